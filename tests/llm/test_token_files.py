"""Sequence files: what is written equals the library's ids, and sequences can be read one by one."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from stratiform.llm import token_files


def test_sequences_hold_all_ids_in_key_order(spark, tmp_path):
    path, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "out")
    rows = [(9 - i, f"text number {i} " * (i * 40)) for i in range(9)] + [(20, None), (21, ""), (-3, "word " * 30_000), (None, "no key"), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string")
    files = token_files.write_sequences(docs.repartition(3), folder, path, length=16)
    library = Tokenizer.from_file(path)
    library.no_truncation()
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids + [1]
    got = sorted(token_files.read_documents(files, folder).collect(), key=lambda r: r.start)
    keys = [r.key for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(got) == len(rows)
    assert sorted((r.key or 0, np.frombuffer(r.tokens, "<u4").tolist()) for r in got) == sorted((k or 0, ids(t)) for k, t in rows)
    assert [r.start for r in got] == np.cumsum([0] + [len(r.tokens) // 4 for r in got])[:-1].tolist()

    stream = []
    for row in sorted(files.collect(), key=lambda r: r.start):
        file = token_files.SequenceFile(f"{folder}/{row.name}")
        for i in range(len(file)):
            sequence, mask = file[i]
            assert len(sequence) == 16 and (mask.all() or i == len(file) - 1) and not sequence.flags.owndata
            stream += sequence[mask == 1].tolist()
    assert stream == [x for r in got for x in np.frombuffer(r.tokens, "<u4").tolist()]


def test_an_empty_table_gives_no_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_sequences(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), path)
    assert files.count() == 0 and token_files.read_documents(files, str(tmp_path / "none")).count() == 0
