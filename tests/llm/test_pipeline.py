"""The corpus pipeline from end to end, on a small folder with odd rows."""

import random
from collections import Counter

import corpus_pipeline
from reelstat.llm.byte_bpe import ByteBpe

# Columns that the stages themselves might use come along.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, key string, row int, size long"


def test_documents_pass_all_stages(spark, scratch):
    rng = random.Random(9)
    plain = ["".join(rng.choices("aeinrst", k=6)) for _ in range(300)]
    line = lambda: " ".join(rng.choices(plain, k=30))
    texts = [(i, line()) for i in range(240)]
    # Made-up insults, so that the first stage has something to find.
    toxic = [(i, f"{line()} blarg{rng.choice(['er', 'ing', 's'])} zonk") for i in range(240, 300)]
    shared = "this line is found in three documents"
    lines = [(i, f"{line()}\n{shared}") for i in (400, 401, 402)]
    copy, repeated, unnamed = line(), line(), line()
    copies = [(500, copy), (501, copy), (502, repeated), (502, repeated), (None, unnamed), (None, unnamed), (503, "  two\r\n\twords é漢 ")]
    nothing = [(600, None), (601, ""), (602, " \n ")]
    rows = [(i, t, None, None, len(t or ""), 99, "k", 98, 97) for i, t in texts + toxic + lines + copies + nothing]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, None, int(i >= 240)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    result = corpus_pipeline.run(spark, scratch)
    got = result.select("*", ByteBpe(spark).decode("token_ids").alias("bytes")).collect()
    # There is one source, so each document that is left comes once; those without words don't.
    want = texts + [(i, t if i == 402 else t.split("\n")[0]) for i, t in lines]
    want += [(500, copy), (502, repeated), (None, unnamed), (503, "  two\r\n\twords é漢 ")]
    assert Counter((r.doc_id, bytes(r.bytes).decode()) for r in got) == Counter(want)
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in got)


def test_stages_return_the_columns_of_documents(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 5, 1, "k", 2, 3)], SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, table, scratch)
            assert result.columns == docs.columns
            assert result.collect() == table.collect()
