"""The corpus pipeline's stages in order on a small corpus.  All texts are made up."""

import random

import corpus_pipeline

STAGES = ["quality rules", "near dedup", "decontamination", "mixing", "sharding"]


def test_each_stage_works_on_what_the_one_before_kept(spark, scratch, monkeypatch):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    clean = {i: text(60) for i in range(40)}
    item = text(25)
    poor = {100: None, 101: "", 102: "too short", 103: " ".join(["the same five words again"] * 30)}
    copies = {200: clean[0], 201: clean[0], 202: clean[7]}
    leaks = {300: f"{text(20)} {item} {text(20)}", 301: f"{text(30)} {item}"}
    docs = clean | poor | copies | leaks
    rows = [(i, t, "en", "web" if i % 4 else "books", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    given = []

    def watched(stage):
        def run_stage(spark, docs, sf_dir):
            given.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
            return stage(spark, docs, sf_dir)
        return run_stage

    assert [name for name, _ in corpus_pipeline.STAGES] == STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    result = corpus_pipeline.run(spark, scratch)
    found = result.collect()
    assert given[0] == sorted(docs)
    assert given[1] == sorted(clean | copies | leaks)  # poor texts are gone
    assert given[2] == sorted(clean | leaks)  # one of each text stays
    assert given[3] == sorted(clean)  # no benchmark item is left
    # Mixing repeats some documents and leaves out others; sharding keeps what it is given.
    assert set(given[4]) <= set(clean) and sorted(r.doc_id for r in found) == given[4] != []
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(result.columns) > 5
    assert all(r.text == clean[r.doc_id] for r in found)
