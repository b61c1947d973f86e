"""The stored-table queries give the documented columns, one row per input row."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import ODD_TEXTS, documents
from tests.llm.test_infilling import plain_reordering
from tests.llm.test_personal import plain_spans
from tillroll.llm import queries
from tillroll.llm.tokens import tokenizer_path


@pytest.fixture()
def stored(spark, scratch_dir):
    """A folder with a small documents table; addresses and numbers are made up for the test."""
    texts = [*ODD_TEXTS, "write to a@b.org or c@d.org, +1 (555) 010-1234", "4111 1111 1111 1111 at 10.0.0.1"]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir, [text or "" for text in texts]


def test_personal_data_counts_and_digests(spark, stored):
    folder, texts = stored
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [
            sum(kind == k for kind, _, _ in base) for k in ("email", "ip", "card", "phone")]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans == listed


def test_infilling_digests(spark, stored):
    folder, texts = stored
    for r in queries.infilling_texts(spark, folder).collect():
        n, form, output = plain_reordering(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.output_sha256) == (n, form, hashlib.sha256(output.encode()).hexdigest())
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_token_files_hold_every_id(spark, stored):
    folder, texts = stored
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    before = 0
    for r in queries.stored_token_ids(spark, folder).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)


def test_cluster_sums_and_digests(spark, scratch_dir):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(300, 64)).tolist()
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(
        f"{scratch_dir}/embeddings.parquet")
    rows = queries.vector_clusters(spark, scratch_dir).toPandas()
    assert len(rows) == 300 and (rows.inertia == rows.distance.sum()).all()
    assert (rows.cluster_inertia == rows.groupby("cluster").distance.transform("sum")).all()
    assert rows.groupby("cluster").centroid_sha256.nunique().max() == 1


def test_held_out_folds(spark, scratch_dir):
    texts = [f"{word} text of some length" for word in "good bad plain odd".split() * 15]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 4 == 1)) for i in range(60)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch_dir}/labels.parquet")
    for query, folds, left_out in ((queries.toxicity_scores, 4, 2), (queries.quality_scores, 5, 0)):
        rows = query(spark, scratch_dir).collect()
        assert len(rows) == 60 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == left_out) for r in rows)
