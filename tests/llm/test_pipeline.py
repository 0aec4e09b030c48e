"""The whole pipeline over made-up documents: what goes, what is masked, what stays."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose
from tests.llm.test_packing import MODEL


def test_decisions_take_effect(spark, rng, scratch):
    clean = {i: prose(rng, 120) for i in range(300)}
    toxic = {i: prose(rng, 60) + ". What a nitwit, such a blockhead. " + prose(rng, 20) for i in range(300, 360)}
    passage = " ".join(f"term{i}" for i in range(40))
    rows = {**clean, **toxic, 400: clean[3], 401: clean[4] + " end", 402: passage + " " + prose(rng, 80),
            403: prose(rng, 80) + " password = hunter2hunter2 thanks", 404: None, 405: ""}  # a made-up credential
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(360)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces: dict = {}
    for r in corpus_pipeline.run(spark, scratch).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    assert set(pieces) >= {*range(300), 403, 404, 405} - {3, 4} and len({3, 400} & set(pieces)) == len({4, 401} & set(pieces)) == 1
    assert not set(pieces) & {*range(300, 360), 402}
    text = Tokenizer.from_file(MODEL).decode(np.frombuffer(b"".join(ids for _, ids in sorted(pieces[403])), "<u4").tolist())
    assert "hunter" not in text and "secret" in text and "thanks" in text


def test_one_of_each_near_copy_stays_when_scans_are_split_anew(spark, rng, scratch, resplit):
    texts = [prose(rng, 80) for _ in range(100)]
    rows = list(enumerate(texts + [t + " end" for t in texts]))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{scratch}/documents")
    kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{scratch}/documents"), scratch).collect()
    assert sorted(r.doc_id % 100 for r in kept) == list(range(100))


def test_odd_rows_pass_every_stage(spark, odd_documents, rng, scratch):
    odd = odd_documents.selectExpr("*", "1 as findings", "2 as masked", "3 as secrets", "4 as document")
    spark.createDataFrame([(i, 1, i % 2) for i in range(1, 8)], "doc_id long, quality int, toxic int").where("toxic = 0").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 40)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs, left in ((odd, odd.distinct().count() - 1), (odd.limit(0), 0)):  # two long texts are equal
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, scratch)
            assert kept.columns == docs.columns
            docs = kept
        assert docs.count() == left
        corpus_pipeline.pack(spark, docs, scratch).collect()
