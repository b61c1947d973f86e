import random

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, documents, words


def test_pipeline_packs_one_copy_of_every_clean_document(spark, scratch_dir):
    draw = random.Random(4)
    known = words(0, 400).split()  # made-up words that clean texts share
    clean = ["\n".join(" ".join(draw.choices(known, k=12)) + "." for _ in range(8)) for _ in range(150)]
    notice = " ".join(draw.choices(known, k=15))
    junk = ["%$# ".join(draw.choices(known, k=60)).upper() for _ in range(80)]
    clean[:10] = [text.replace("\n", " ") for text in clean[:10]]
    near = [f"{text} {word}" for text, word in zip(clean[:20], known)]  # half of them share lines, half none
    texts = [*clean, *junk, *near, *ODD_TEXTS[:5]]
    texts[100], texts[101] = f"{texts[100]}\n{notice}", f"{texts[101]}\n{notice}"
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 150), 0) for i in range(230) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    assert set(packed.doc_id) == set(range(150))
    assert (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()
    stage = dict(corpus_pipeline.STAGES)["line dedup"](spark, docs, scratch_dir)
    assert stage.columns == docs.columns
    cut = {r.doc_id: r.text for r in stage.where("doc_id in (100, 101)").collect()}
    assert cut == {100: texts[100], 101: clean[101]}
