import hashlib
import io
import random
import shutil
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import ODD_TEXTS, documents, words
from tillroll.llm import packing, pieces, token_files, tokens
from tillroll.llm.tokens import tokenizer_path

TEXTS = [*ODD_TEXTS, *(words(i, 20 * i) for i in range(60))]


def library_ids(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packing_places_every_token_once_with_little_padding(spark):
    packed = packing.pack_documents(documents(spark, TEXTS), tokenizer_path("byte_bpe_50k.json"),
                                    end_id=1, with_ids=True)
    rows = packed.toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in rows.groupby("doc_id"):
        ids = library_ids("byte_bpe_50k.json", TEXTS[doc_id], 1)
        assert np.concatenate(own.ids.to_list()).tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()][:-1]
        assert (own.doc_tokens == len(ids)).all()
        crcs = [zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes()) for s, n in zip(own.start, own.length)]
        assert own.ids_crc32.tolist() == crcs
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()][:-1]
        assert own.length.sum() <= 2048
    total, sequences = rows.length.sum(), rows.sequence_id.nunique()
    assert sequences <= 1 + 1.02 * total / 2048
    whole = packing.assemble_sequences(packed).toPandas()
    assert sum(map(len, whole.ids)) == total and len(whole) == sequences


def test_packing_with_ids_leaves_no_words_in_the_workers(spark, scratch_dir):
    path = shutil.copy(tokenizer_path("byte_bpe_50k.json"), scratch_dir)  # no other test has used this encoder
    packing.pack_documents(documents(spark, TEXTS), path, end_id=1, with_ids=True).collect()

    def remembered(batches):
        for batch in batches:
            known = tokens.word_encoder(path)._known
            yield batch.assign(id=len(known.recent) + len(known._older))

    assert {row.id for row in spark.range(0, 16, 1, 16).mapInPandas(remembered, "id long").collect()} == {0}


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(0).integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    filled, expected = [], np.zeros(500, int)
    for i in np.argsort(-lengths, kind="stable"):
        chosen = next((b for b, used in enumerate(filled) if used + lengths[i] <= 100), len(filled))
        filled += [0] * (chosen == len(filled))
        expected[i] = chosen
        filled[chosen] += lengths[i]
    assert bins.tolist() == expected.tolist()


def test_token_files_give_back_every_document(spark, scratch_dir):
    docs = documents(spark, TEXTS)
    files = token_files.write_token_files(docs, f"{scratch_dir}/ids", tokenizer_path("word_bpe_49k.json"), 2)
    rows = token_files.read_token_files(files).toPandas().sort_values("doc_id")
    expected = [library_ids("word_bpe_49k.json", t, 2) for t in TEXTS]
    assert rows.doc_id.tolist() == list(range(len(TEXTS)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in rows.ids] == expected
    assert rows.start.tolist() == [0, *np.cumsum([len(e) for e in expected])][:-1]
    some = token_files.read_token_files(files, [3, 9, 99]).toPandas()
    assert sorted(some.doc_id) == [3, 9]


def test_a_damaged_frame_is_noticed():
    file = io.BytesIO()
    writer = token_files.FrameWriter(file)
    for content in (b"", b"first" * 50, b"second"):
        writer.add(content)
    writer.finish()
    assert [token_files.FrameReader(file).frame(i) for i in range(3)] == [b"", b"first" * 50, b"second"]
    size = len(file.getvalue())
    file.seek(size - token_files._END.size - 4)  # the last checksum
    file.write(bytes(4))
    with pytest.raises(ValueError):
        token_files.FrameReader(file).frame(2)


def test_pieces_match_the_sentencepiece_library(spark):
    rows = (pieces.encode_pieces(documents(spark, TEXTS), tokenizer_path("piece_bpe_32k.model"))
            .toPandas().sort_values("doc_id"))
    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    for text, row in zip(TEXTS, rows.itertuples()):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert list(row.ids) == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded == library.decode(ids)


def test_empty_tables_give_no_rows(spark, scratch_dir):
    none = documents(spark, ["x"]).where("false")
    assert packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json"), 1).isEmpty()
    assert pieces.encode_pieces(none, tokenizer_path("piece_bpe_32k.model")).isEmpty()
    files = token_files.write_token_files(none, f"{scratch_dir}/none", tokenizer_path("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(files).isEmpty()


def test_word_memory_stays_within_its_bound():
    memory = tokens.WordMemory(most_bytes=200_000)
    for i in range(200):
        memory.make_room()
        batch = {"often"} | {f"{i} {k}" + "x" * 1000 for k in range(50)}  # long words, as without spaces
        new = memory.unknown(batch)
        assert ("often" in new) == (i == 0)
        memory.keep(dict.fromkeys(new, b"ids"))
        assert batch <= memory.recent.keys() and len(memory.recent) + len(memory._older) < 500


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_known_words_are_not_encoded_again_beside_marks_and_line_breaks(name):
    encoder, encoded = tokens.WordEncoder(tokenizer_path(name)), []
    known = ["été", "Rain", "snow"]  # made up, as is the text below
    marks = [".", ",", "!!"]
    list(encoder.encode(["x " + " ".join([*known, *(k + m for k in known for m in marks)])
                         + "".join(f"\n\n{k}" for k in known)]))

    class Recorder:
        def __init__(self, tokenizer):
            self._tokenizer = tokenizer

        def encode(self, text, **options):
            encoded.extend([text] if isinstance(text, str) else text)
            return self._tokenizer.encode(text, **options)

    library, encoder._tokenizer = encoder._tokenizer, Recorder(encoder._tokenizer)
    text = "x " + " ".join(f"{a}{m}{gap}{b}" for a in known for b in known for m in marks for gap in ("\n", "\n\n"))
    ids = np.frombuffer(next(encoder.encode([text])), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids
    assert encoded == ["x"]  # only the first word, which has no space before it


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_the_whole_text(name):
    parts = ["a", "Été", "İ", "DŽ", "e\u0301", "가", "1", "½", "'s", "'", ".", ",", "!!", "</s>", "\x1c", "\u3000",
             "\t", "\r\n", "\n", "\n\n", "\n\n\n", " ", " ", " ", " ", "  "]
    draw = random.Random(0)
    texts = ["", " ", "\n", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000))]
    found = list(tokens.WordEncoder(tokenizer_path(name)).encode(texts))
    library = Tokenizer.from_file(tokenizer_path(name))
    library.encode_special_tokens = True
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]
