import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from stancelens.llm.token_files import (
    BLOCK_IDS,
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from stancelens.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    records,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_every_width(bits):
    for count in (0, 1, 8, 1003):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, count, np.uint32)
        packed = pack_bits(ids, bits)
        assert len(packed) == -(-count // 8) * bits
        assert int.from_bytes(packed, "little") == sum(
            int(v) << n * bits for n, v in enumerate(ids)
        )
        assert np.array_equal(unpack_bits(packed, bits)[:count], ids)


def test_token_files_round_trip_in_doc_id_order(spark, vocabulary, tmp_path):
    texts = EDGE_CASE_TEXTS + [" ".join(make_random_text(n, 20 * n)) for n in range(40)]
    rows = [(2**60 - 7 * n if n % 2 else -n, text) for n, text in enumerate(texts)]
    rows += [(5, "twice"), (5, "twice"), (5, "again")]
    docs = with_clashing_columns(make_documents_df(spark, [*rows, (None, "no id")]))
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        docs, output_dir, vocabulary, 2, text_bytes_per_file=10_000
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    start = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    file_names = {row["file"] for row in records(manifest)}
    assert len(file_names) > 3 and set(os.listdir(output_dir)) == file_names | {
        "manifest"
    }


def test_token_file_supports_random_access(spark, vocabulary, out_dir):
    texts = ["short", " ".join(make_random_text(0, 60_000))]
    eos_id = 70_000
    [entry] = records(
        write_token_files(make_documents_df(spark, texts), out_dir, vocabulary, eos_id)
    )
    first_ids, second_ids = (
        e.ids + [eos_id] for e in Tokenizer.from_file(vocabulary).encode_batch(texts)
    )
    with pa.OSFile(f"{out_dir}/{entry['file']}") as file:
        token_file = TokenFile(file)
        assert (
            token_file.bits == 17
            and file.size() < len(first_ids + second_ids) * 17 / 8 + 200
        )
        assert token_file.document(1).tolist() == second_ids
        for start, stop in [(0, 0), (3, 4), (BLOCK_IDS - 5, 2 * BLOCK_IDS + 3)]:
            assert (
                token_file.read(start, stop).tolist()
                == (first_ids + second_ids)[start:stop]
            )
        with pytest.raises(KeyError):
            token_file.document(2)
        with pytest.raises(ValueError):
            TokenFile(pa.BufferReader(file.read_at(1000, 0)))


@pytest.mark.parametrize("place", [0, -48], ids=["in a token", "in a document id"])
def test_checksum_detects_single_bit_flip(spark, vocabulary, out_dir, place):
    [entry] = records(
        write_token_files(
            make_documents_df(spark, ["a b", "c"]), out_dir, vocabulary, 2
        )
    )
    content = bytearray((path := Path(out_dir, entry["file"])).read_bytes())
    content[place] ^= 1
    path.write_bytes(content)
    with pytest.raises(PythonException, match="fails the checksums"):
        read_token_files(spark, out_dir).collect()


def test_allows_empty_input_and_rejects_incomplete_or_existing_output(
    spark, vocabulary, out_dir
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, out_dir)
    assert (
        write_token_files(make_documents_df(spark, []), out_dir, vocabulary, 2).count()
        == 0
    )
    assert read_token_files(spark, out_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, ["a"]), out_dir, vocabulary, 2)
