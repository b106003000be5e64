"""The stages one after the other, on made-up documents with known faults."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(1)

    def words(n):
        return [f"w{rng.randrange(10**7)}" for _ in range(n)]

    passage = words(80)
    rows = []
    for i in range(60):
        own = words(200)
        if i % 10 == 5:
            own[100:100] = passage
        rows.append((i, " ".join(own), "en", f"s{i % 3}", 1, 7))
    rows += [(100 + i, rows[i][1], "en", "s0", 1, 7) for i in range(5)]  # copies
    rows += [(200, "too short", "en", "s0", 1, 7), (201, None, None, None, None, None), (202, "same words again " * 50, "en", "s0", 1, 7)]
    names = "doc_id long, text string, lang string, source string, n_chars long, slot int"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if name != "packing":
            assert docs.columns == columns + ["mixture_position"] * (name == "mixing sources")
        if name == "SimHash near-dedup":
            assert sorted(r.doc_id for r in docs.collect()) == list(range(60))
        if name == "substring dedup":
            text = {r.doc_id: r for r in docs.collect()}
            assert sum(" ".join(passage[10:70]) in r.text for r in text.values()) == 1
            assert all(text[i].text == rows[i][1] for i in range(60) if i % 10 != 5)
            assert text[15].n_chars == len(text[15].text)
    assert {r.doc_id for r in docs.collect()} == set(range(60))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_batches_hold_the_sources_as_the_mixture_orders_them(spark, tmp_path):
    rows = [(i, "w " * 512, "small" if i % 10 == 0 else "large") for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.source_mixture(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    order = [r.doc_id for r in mixed.orderBy("mixture_position").collect()]
    packed = corpus_pipeline.packed_sequences(spark, mixed, "").collect()
    assert [r.doc_id for r in sorted(packed, key=lambda r: (r.batch, r.place))] == order
    # A tenth of the documents; the mixture takes more of them while both sources last.
    assert sum(d % 10 == 0 for d in order[:2560]) / 2560 > 0.15
