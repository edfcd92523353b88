"""Token alignment against the tokenizers' own libraries and a plain search for common ends."""

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from forgelens.llm import queries
from forgelens.llm.token_alignment import ALIGNED, align, overlaps
from forgelens.llm.tokens import _byte_names, tokenizer_path

# made-up texts: white space of all kinds, strings of special tokens, the piece model's own space mark
TEXTS = ["The internationalisation of tokens", "", None, "two  spaces", "\nbreak", "a\nb \n c\n\nd", "x▁y", "▁", " lead", "tail ",
         "é ü 漢字 🙂 é", "</s> <|endoftext|> <0x0A> <unk>", "tab\tand\r\nreturn", "word " * 2_000, "z" * 3_000, "　  .",
         "The internationalisation of tokens"]


def plain(text, whole, model, names):
    """Ids of either side and the groups between common ends."""
    if not text:
        return [], [], []
    a, b = whole.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    spelled_a = [bytes(names[c] for c in whole.id_to_token(i)) for i in a]
    spelled_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in zip(b, map(model.id_to_piece, b), strict=True)]
    if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
        return [], [], []
    ends_a, ends_b = ({int(e): n for n, e in enumerate(np.cumsum([len(t) for t in s]), 1)} for s in (spelled_a, spelled_b))
    groups, i, j = [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        groups.append((a[i:ends_a[end]], b[j:ends_b[end]]))
        i, j = ends_a[end], ends_b[end]
    return a, b, groups


def test_documents_equal_a_plain_alignment(spark, tmp_path):
    spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0])], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    whole, model = Tokenizer.from_file(tokenizer_path()), sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(None, "piece_bpe_32k.model"))
    whole.encode_special_tokens = True
    found = [plain(t, whole, model, _byte_names()) for t in [*TEXTS, TEXTS[0]]]
    links = [[(x[-1], y[-1]) for x, y in groups] for _, _, groups in found]
    counts, best = Counter(pair for own in links for pair in own), {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = []
    for doc, (a, b, groups), own in zip([*range(len(TEXTS)), 0], found, links, strict=True):
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected.append((doc, len(a), len(b), len(groups), len(own), sum(counts[p] == best[p[1]] for p in own),
                         sum(counts[p] for p in own), hashlib.sha256(listed.encode()).hexdigest() if a else ""))
    assert sorted(map(tuple, queries.aligned_tokens(spark, str(tmp_path)).collect())) == sorted(expected)
    assert sum(row[1] > 0 for row in expected) >= 12


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.aligned_tokens(spark, str(tmp_path)).count() == 0


def test_overlaps_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(50):
        one, other = (np.append(np.sort(rng.choice(np.arange(1, 30), rng.integers(0, 12), replace=False)), 30) for _ in range(2))
        spans = [list(zip([0, *e[:-1]], e, strict=True)) for e in (one, other)]
        expected = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        assert list(zip(*overlaps(one, other), strict=True)) == expected


def test_texts_that_pieces_change_have_no_tokens():
    paths = tokenizer_path(), tokenizer_path(None, "piece_bpe_32k.model")
    assert align("x▁y", *paths) == dict.fromkeys(ALIGNED, b"") != align("x y", *paths)
