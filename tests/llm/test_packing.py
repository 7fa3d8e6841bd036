from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from careloom.llm.packing import pack, plan_slots
from careloom.llm.subwords import encode, tokenizer_folder
from tests.llm.corpus import ODD, documents, text


def whole_ids(value):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(value or "", add_special_tokens=False).ids, 0]


def test_pieces_carry_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, rng.choice([1, 3, 20, 60, 400]))) for i in range(60)]
    rows += [*ODD, (61, "<|endoftext|> is text"), (62, " " * 5000 + "x"), (63, "a  b   c\r\n\r\n d")]
    out = pack(documents(spark, rows), capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in out:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == {i for i, _ in rows}
    assert len(pieces[9005]) == 2
    for doc_id, value in rows:
        if doc_id == 9005:
            continue
        ids, at = np.array(whole_ids(value), dtype="<u4"), 0
        for k, piece in enumerate(sorted(pieces[doc_id], key=lambda row: row.piece)):
            assert (piece.piece, piece.start) == (k, at)
            assert piece.ids_crc32 == zlib.crc32(ids[at:at + piece.length].tobytes())
            assert k == 0 or piece.length == 64
            at += piece.length
        assert at == len(ids)
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(row.length for row in out)
    assert len(sequences) <= -(-total // 64) + 2


def test_no_documents_give_no_pieces(spark):
    assert pack(documents(spark, [])).count() == 0


def test_plan_matches_best_fit_piece_by_piece():
    rng = random.Random(1)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 30) for _ in range(rng.randint(1, 12))}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [k for k, room in enumerate(free) if room >= length]
                if fitting:
                    free[min(fitting, key=free.__getitem__)] -= length
                else:
                    free.append(40 - length)
        runs = plan_slots(counts, 40)
        used = set()
        for run in runs:
            pieces = min((r.rank for r in runs if r.length == run.length and r.rank > run.rank), default=counts[run.length]) - run.rank
            used |= {run.sequence + k // run.per_sequence for k in range(pieces)}
        assert len(used) == len(free)


def test_names_of_special_tokens_become_their_ids():
    folder = tokenizer_folder()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for value in ("a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|>\n\n<|endoftext|>y", "<|endoftext|" + " " * 3000 + "<|endoftext|>"):
        assert encode(value, folder, special=True).tolist() == tokenizer.encode(value, add_special_tokens=False).ids
        assert len(encode(value, folder)) > len(encode(value, folder, special=True))
