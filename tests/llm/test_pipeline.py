import corpus_pipeline


def test_every_stage_takes_odd_and_no_rows(spark, small, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, small).columns == docs.columns
        last = corpus_pipeline.STAGES[-1][1](spark, docs, small)
        assert last.count() == docs.count() and {"shard", "slot"} <= set(last.columns)


def test_the_pipeline_ends_in_shards(spark, small):
    found = corpus_pipeline.run(spark, small)
    assert 0 < found.count() and found.filter("shard not between 0 and 15 or text is null").count() == 0


def test_stages_remove_what_they_should_and_nothing_else(spark, sf, scratch_dir):
    stages = dict(corpus_pipeline.STAGES)
    tables = {name: spark.read.parquet(f"{sf}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    labels = {r.doc_id: r.quality for r in tables["labels"].collect()}
    docs = tables["documents"].select("doc_id", "text", "source")
    kept = {r.doc_id for r in stages["quality"](spark, docs, sf).collect()}
    good, poor = ({n for n, quality in labels.items() if quality == of} for of in (1, 0))
    assert len(good & kept) > 0.95 * len(good) and len(poor & kept) < 0.05 * len(poor)

    own = [(n, " ".join(f"w{n * 1000 + k}" for k in range(300)), "a") for n in range(40)]  # made-up clean texts
    copies = [(100 + n, own[n][1], "b") for n in range(10)]
    passage = next(r.text for r in tables["benchmark"].collect() if r.text and len(r.text.split()) >= 10)
    leaks = [(200 + n, f"{own[n][1][:900]} {passage} {n} more", "b") for n in range(20, 25)]
    made = spark.createDataFrame(own + copies + leaks, docs.schema)
    once = stages["near_duplicates"](spark, made, sf)
    assert {r.doc_id for r in once.collect()} == {r[0] for r in own + leaks}
    assert {r.doc_id for r in stages["decontamination"](spark, once, sf).collect()} == {r[0] for r in own}

    tables["labels"].limit(0).write.parquet(f"{scratch_dir}/labels.parquet")
    assert stages["quality"](spark, made, scratch_dir).count() == made.count()
