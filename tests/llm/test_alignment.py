"""Token alignment against a plain scan of both tokenizers' byte ranges."""

import collections
import os
import sys

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tiffin.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up texts: names of special tokens, odd spaces, characters without a piece, and one that can't be given back.
TEXTS = [None, "", " ", "one  two\n\tthree", "<|endoftext|> </s> <0x41>", "naïve 𝔘nicode \x00", "a ▁ b", "one  two", "x" * 5000,
         "one two " * 20_000]


def expected(texts):
    tokenizer, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokenizer.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        plain = {k: token for token, k in alignment.byte_level_tokens(file.read()).items()}
    found = []
    for text in texts:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spans = []
        for spelt in ([plain[k] for k in a], [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
                                              else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]):
            if b"".join(spelt) != (f" {text}".encode() if text else b""):
                a = b = []
            ends = [0]
            for token in spelt:
                ends.append(ends[-1] + len(token))
            spans.append(ends)
        links, first = [], 0
        for i, left in enumerate(a):
            while spans[1][first + 1] <= spans[0][i]:
                first += 1
            for j in range(first, len(b)):
                if spans[1][j] >= spans[0][i + 1]:
                    break
                links.append((left, b[j]))
        groups, at = [], [0, 0]
        for end in sorted(set(spans[0][1:]) & set(spans[1][1:])) if a else []:
            group = []
            for k, ids in enumerate((a, b)):
                last = spans[k].index(end, at[k])
                group.append(",".join(map(str, ids[at[k]:last])))
                at[k] = last
            groups.append("|".join(group))
        found.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts, most = collections.Counter(link for *_, links, _ in found for link in set(links)), collections.Counter()
    for (left, _), n in counts.items():
        most[left] = max(most[left], n)
    return [(a, b, n, len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links), groups)
            for a, b, n, links, groups in found]


@pytest.mark.parametrize("counts_at_once", [10, 1 << 22])
def test_alignment_matches_byte_ranges(table, monkeypatch, counts_at_once):
    monkeypatch.setattr(alignment, "SLICE", counts_at_once)
    texts = TEXTS if counts_at_once > 10 else TEXTS[:4]
    df = table("doc_id long, text string, row string, links string", [(k or None, text, "x", None) for k, text in enumerate(texts)])
    found = {(r.doc_id or 0): tuple(r)[1:] for r in alignment.align_tokens(df, *FILES).collect()}
    assert [found[k] for k in range(len(texts))] == expected(texts)


def test_alignment_of_no_rows(table):
    assert alignment.align_tokens(table("doc_id long, text string", []), *FILES, digest=True).collect() == []


def test_long_texts_are_aligned_without_calls_per_word():
    with open(FILES[0], encoding="utf-8") as words, open(FILES[1], "rb") as model:
        aligner = alignment.Aligner(words.read(), model.read())

    def calls(text):
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event) if event == "call" else None)
        try:
            aligner.align_batch([text])
        finally:
            sys.setprofile(None)
        return len(seen)

    short, long = " ".join(f"made{k}up" for k in range(10)), " ".join(f"word{k}s" for k in range(5000))
    assert calls(long) <= calls(short) + 10
