"""Core numbers against a sequential peel, and near titles against all pairs; all on made-up rows."""

import random

from reelstat import schemas
from reelstat.operators.edit_distance import near_texts
from reelstat.plans.matches import landed_title_matches


def peel(pairs):
    """Core numbers by taking away the node with fewest links, one at a time."""
    links = {}
    for user, movie in pairs:
        links.setdefault(("user", user), set()).add(("movie", movie))
        links.setdefault(("movie", movie), set()).add(("user", user))
    rows, core = {node: len(found) for node, found in links.items()}, 0
    found = set()
    while links:
        node = min(links, key=lambda n: (len(links[n]), n))
        core = max(core, len(links[node]))
        found.add((*node, rows[node], core))
        for other in links.pop(node):
            links[other].discard(node)
    return found


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def allowed(a, b):
    distance = edits(a, b)
    return distance if distance <= min(2, max(len(a), len(b)) // 5) else None


def changed(draw, text, letters):
    for _ in range(draw.randint(0, 3)):
        at = draw.randint(0, len(text))
        text = text[:at] + draw.choice(["", *letters]) + text[at + draw.randint(0, 1):]
    return text


def test_near_texts_equal_all_pairs(spark):
    draw = random.Random(6)
    letters = "abé東😀"
    left = {"".join(draw.choices(letters, k=draw.randint(1, 14))) for _ in range(80)}
    right = {changed(draw, text, letters) for text in left for _ in range(4)}
    frames = [spark.createDataFrame([(y, t) for t in [*texts, None] for y in (1, 2)], "year int, text string") for texts in (left, right)]
    found = {tuple(r) for r in near_texts(*frames, "year").collect()}
    expected = {(y, a, b, allowed(a, b)) for y in (1, 2) for a in left for b in right if b and allowed(a, b) is not None}
    assert found == expected and any(row[3] == 2 for row in expected)


def test_title_matches_equal_brute_force(spark):
    draw = random.Random(7)
    titles = ["Night Train West", "Gold", "The Long Harbour", "Señor Láska"]
    movies = [(draw.randint(1, 12), changed(draw, draw.choice(titles), "ab "), draw.choice(["2001-05-06", "2002-01-01 00:00:00", "TBA"]))
              for _ in range(70)] + [(3, None, "2001-01-01"), (4, "", "2001-01-01")]
    landed = [(draw.randint(1, 14), changed(draw, draw.choice(titles).upper(), "AB "), draw.choice(["2001-12-31", "2002-01-01", ""]))
              for _ in range(40)] + [(5, "", "2001-01-01")]
    lines = [(i, "f", f"{m},{title},plot,{date},1,2,3,4") for i, (m, title, date) in enumerate(landed)] + [(99, "f", "cut short")]
    found = landed_title_matches(spark.createDataFrame(lines, schemas.TABLES["movie_csv_lines"]),
                                 spark.createDataFrame([(m, t, "x", d, 1.0, 1, 1, 1.0) for m, t, d in movies], schemas.MOVIES))
    expected = []
    for i, (movie, title, date) in enumerate(landed):
        own = title.lower().strip(" ")
        near = [(allowed(own, t.lower().strip(" ")), m) for m, t, d in movies
                if t and t.strip(" ") and own and m != movie and date and d[:4] == date[:4]]
        distance, match = min((n for n in near if n[0] is not None), default=(None, None))
        expected.append((i, movie, match, distance))
    assert sorted(map(tuple, found.collect())) == expected
    assert any(row[2] for row in expected)
