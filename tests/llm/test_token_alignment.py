"""Token alignment against a plain version over byte offsets, on made-up texts with odd rows among them."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbside.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def _byte_of():
    """The usual way to write bytes as characters: printable ones stay, the others follow from 256 on."""
    found, extra = {}, 0
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            found[chr(b)] = b
        else:
            found[chr(256 + extra)] = b
            extra += 1
    return found


@pytest.fixture(scope="module")
def plain():
    """Ids, groups and links of a text by comparing the byte offsets of all token ends."""
    full = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    full.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = _byte_of()

    def piece(i):
        p = pieces.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()

    def align(text):
        if not text:
            return [], [], [], []
        a, b = full.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        ends = []
        for ids, spell in ((a, lambda i: bytes(letters[c] for c in full.id_to_token(i))), (b, piece)):
            at, ends_here, spelled = 0, {}, b""
            for k, i in enumerate(ids):
                spelled += spell(i)
                ends_here[len(spelled)] = k
            if spelled != (" " + text).encode():
                return [], [], [], []
            ends.append(ends_here)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            m, n = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
            links.append((a[m - 1], b[n - 1]))
            i, j = m, n
        return a, b, groups, links

    return align


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["the", "Straße", "house", "unbelievable", "123456", "日本語", "naïve", "🙂", "\t", "a_b", "...", "ing", "  ", "\n\n", "<|endoftext|>", "İ"]
    rows = {i: " ".join(rng.choices(words, k=rng.randint(1, 80))) for i in range(60)}
    return rows | {900: None, 901: "", 902: " ", 903: "a▁b", 904: "<|endoftext|>", 905: "<s></s><unk>", 906: "\0", 907: "x" * 3_000,
                   908: "one two " * 12_000, 909: rows[0], 910: " leading", 911: "ﬁ ½"}


@pytest.mark.parametrize("frequent", [0, 5, 1 << 18])
def test_equals_the_plain_version(spark, plain, texts, frequent):
    aligned = {i: plain(t) for i, t in texts.items()}
    counts = Counter(link for *_, links in aligned.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = {i: (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, (a, b, groups, links) in aligned.items()}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_a int").repartition(3)
    found = token_alignment.rate_alignments(docs, FOLDER, frequent)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert expected[903] == (0, 0, 0, 0, 0, 0, "") and expected[908][0] > 20_000


def test_groups_can_be_had(spark, plain, texts):
    docs = spark.createDataFrame([(i, texts[i]) for i in (0, 1, 2, 900)], "doc_id long, text string")
    found = {r.doc_id: r.groups for r in token_alignment.align_tokens(docs, FOLDER, with_groups=True).collect()}
    assert found == {i: ";".join(plain(texts[i])[2]) for i in (0, 1, 2, 900)}


def test_remembered_windows_may_be_forgotten(monkeypatch, plain, texts):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    monkeypatch.setattr(token_alignment, "WINDOW_TOKENS", 4)
    monkeypatch.setattr(token_alignment, "WINDOWS", 7)
    for i in range(20):
        assert token_alignment.align_text(texts[i], FOLDER)[2].decode() == ";".join(plain(texts[i])[2])


def test_empty_table(spark):
    assert token_alignment.rate_alignments(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0
