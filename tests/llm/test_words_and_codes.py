"""Spelling variants, vector codes and encoding over a word trie against brute force."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from reelstat.llm import spelling, trie_bpe, vector_codes


def near_by_brute_force(words):
    """The words that one inserted, deleted or replaced letter away, by leaving out each letter."""
    near, without = defaultdict(set), defaultdict(set)
    for word in words:
        for i in range(len(word)):
            shorter = word[:i] + word[i + 1:]
            without[i, shorter].add(word)
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in without.values():
        for word in group:
            near[word] |= group - {word}
    return near


@pytest.fixture(scope="module")
def word_counts():
    """Made-up words with many one-letter variants: repeated letters, common beginnings, chains."""
    rng = random.Random(3)
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "bababab", "abababa", "éclairées", "éclairees", "ÿÿÿÿÿÿÿ"]
    words += ["".join(rng.choices("abcdeé", k=rng.randint(7, 12))) for _ in range(150)]
    words += ["common" + "".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(150)]
    for word in list(words):
        for _ in range(3):
            i = rng.randrange(len(word))
            words.append(word[:i] + rng.choice(["", "a", "b", word[i] + "a"]) + word[i + 1:])
    return {w: 10 ** rng.randint(0, 4) * rng.randint(2, 4) for w in words if len(w) >= 7}


def test_spelling_variants_and_their_common_words(spark, word_counts, monkeypatch):
    # A gram counts as common early, so that grams of all lengths are in use.
    monkeypatch.setattr(spelling, "EXTEND_ABOVE", 50)
    got = spelling.spelling_variants(spark.createDataFrame(list(word_counts.items()), "word string, n long")).collect()
    near, form = near_by_brute_force(word_counts), {}
    for word, n in word_counts.items():
        if near[word]:
            best = min(near[word], key=lambda x: (-word_counts[x], x))
            if word_counts[best] >= 10 * n:
                form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    assert any(form[word] in form for word in form)
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(
        (w, form.get(w), root(w), n, len(near[w]), word_counts.get(form.get(w))) for w, n in word_counts.items())


def test_words_are_counted_over_whole_texts(spark):
    texts = [(1, "Letters letters LETTERS; Élan-vital"), (2, None), (None, "letters\nshort short 12345678 Élanvital élanvital"),
             (2, ""), (2, "x" * 100_000 + " " + "x" * 100_000)]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert dict(map(tuple, spelling.count_words(runs).collect())) == {"letters": 4, "x" * 100_000: 2}


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def codes_by_brute_force(vectors, parts, entries, rounds):
    """Codes and errors of integer vectors in order of their ids, and the codebooks."""
    codes, errors, books = [], 0, []
    for part in np.split(np.array(vectors), parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            if step < rounds:
                for k in set(nearest.tolist()):
                    book[k] = part[nearest == k].sum(0) // (nearest == k).sum()
        codes.append(nearest)
        errors = errors + distance.min(1)
        books.append(book)
    return np.array(codes).T.tolist(), errors.tolist(), np.array(books)


@pytest.mark.parametrize("n_vectors", [3, 700])
def test_vector_codes(spark, n_vectors):
    rng = np.random.default_rng(2)
    # Coarse steps, so that many entries are equally near.
    vectors = (rng.integers(-3, 4, (n_vectors, 8)) / 2).tolist()
    ids = rng.permutation(n_vectors).tolist()
    rows = [(i, v, "x", 7) for i, v in zip(ids, vectors)]
    odd = [(-1, None, "x", 7), (-2, [math.nan] + [0.0] * 7, "x", 7), (-3, [math.inf] + [0.0] * 7, "x", 7),
           (-4, [None] + [0.0] * 7, "x", 7), (-5, [], None, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, row string, codes int").repartition(4)
    coded, books = vector_codes.compress_vectors(table, parts=4, entries=16, rounds=3)
    got = coded.orderBy("vec_id").collect()
    by_id = dict(zip(ids, vectors))
    codes, errors, want = codes_by_brute_force([[math.floor(1024 * x) for x in by_id[i]] for i in range(n_vectors)], 4, 16, 3)
    assert [r.vec_id for r in got] == list(range(n_vectors)) and {r.row for r in got} == {"x"}
    assert [r.codes for r in got] == codes and [r.error for r in got] == errors
    assert (books == want).all()
    back = coded.select("error", "embedding", vector_codes.restore("codes", books).alias("back")).collect()
    for r in back:
        # The middle of a step is half a step away from its floor.
        off = math.sqrt(sum((a - b) ** 2 for a, b in zip(r.embedding, r.back))) * 1024
        assert abs(off - math.sqrt(r.error)) <= math.sqrt(8) / 2 + 0.01


def test_rows_that_repeat_an_id_or_lack_one_get_codes(spark):
    rows = [(None, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [3.0, 4.0])]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), parts=2)
    assert Counter(r.vec_id for r in coded.collect()) == {5: 3, None: 1}
    assert {r.error for r in coded.collect()} == {0}
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert none.count() == 0 and books.size == 0


def test_trie_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], trie_bpe.DEFAULT_TOKENIZER_FILE)
    reference = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    alphabets = ["ab", "aab ", "the aeiou", "-= \n\t", "abcdefghijklmnopqrstuvwxyz", "éèяп日本 a", "0123456789.,", "aA'sdlltre ",
                 "\x00\x1c\x85\xa0  a​😀"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for letters in alphabets for _ in range(150)]
    texts += [None, "", "a  <|endoftext|> b", "<|endoftext", "a" * 20_000, "ab" * 5000, " " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    tokenizer = trie_bpe.Tokenizer(spark)
    both = tokenizer.encode_and_decode("text").alias("both")
    got = (docs.select("doc_id", tokenizer.encode("text").alias("ids"), both)
           .withColumn("back", tokenizer.decode("ids")).orderBy("doc_id").collect())
    for row, text in zip(got, texts, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.back == reference.decode(ids, skip_special_tokens=False) == (text or "")
        assert (row.both.ids, row.both.text) == (row.ids, row.back)
