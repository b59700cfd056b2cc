"""The alignment of two tokenizers against a plain comparison of all token ends."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from learnlytics.llm import piece_spans, token_alignment, token_archive

#: Made-up texts: odd spaces, several scripts, strings that look like special tokens.
TEXTS = [
    None, "", " ", "a", "  two  spaces\n\n\tand more ", "été – 日本語 \U0001f600\U0001f600 x", "x▁y", "<s> </s> <|endoftext|> <0x41>",
    "Internationalisation of tokenisers isn't easy; 1234567 times 3.14159!", "same text here", "same text here", "a\0b", "a" * 3000, "\r\n" * 50,
]


def plainly_aligned(text, library, pieces):
    """Tokens and groups from the libraries' own texts of each token."""
    if not text:
        return [], [], []
    a = library.encode(" " + text, add_special_tokens=False)
    byte = {c: b for b, c in enumerate(alphabet())}
    ends_a = np.cumsum([len([byte[c] for c in token]) for token in a.tokens]).tolist()
    b = pieces.encode(text)
    tokens = [bytes([int(p[3:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces.id_to_piece(b), strict=True)]
    if b"".join(tokens) != b" " + text.encode():
        return [], [], []
    ends_b = np.cumsum(list(map(len, tokens))).tolist()
    shared = sorted(set(ends_a) & set(ends_b))
    return a.ids, b, [(ends_a.index(end), ends_b.index(end)) for end in shared]


def alphabet():
    """The character that byte-level vocabularies write for each byte."""
    printable = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    rest = iter(range(256, 324))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def test_alignment_equals_a_plain_comparison(spark, docs):
    draw = random.Random(3)
    texts = [*TEXTS, *("".join(draw.choices("ab cé\n1-", k=draw.randrange(200))) for _ in range(60))]
    tokenizer, model = token_archive.read_tokenizer(), piece_spans.read_model()
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    pieces = piece_spans.SentencePieceProcessor(model_proto=model)
    plain = [plainly_aligned(text, library, pieces) for text in texts]
    found = {r.doc_id: r for r in token_alignment.align_documents(docs(texts), tokenizer, model).collect()}
    counts, highest = Counter((a[i], b[j]) for a, b, ends in plain for i, j in ends), defaultdict(int)
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    digests = {r.doc_id: r for r in token_alignment.alignment_digests(docs(texts), tokenizer, model).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, (a, b, ends) in enumerate(plain):
        assert (found[i].a_ids, found[i].b_ids, list(zip(found[i].a_ends, found[i].b_ends, strict=True))) == (a, b, ends)
        groups, last = [], (-1, -1)
        for end in ends:
            groups.append("|".join(",".join(map(str, ids[s + 1 : e + 1])) for ids, s, e in zip((a, b), last, end, strict=True)))
            last = end
        links = [(a[x], b[y]) for x, y in ends]
        row = digests[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(ends), len(ends))
        assert row.groups_sha256 == (sha256(";".join(groups).encode()).hexdigest() if a else "")
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
    assert not found[6].a_ids and found[7].a_ids  # the first holds the mark for spaces
    assert token_alignment.alignment_digests(docs([]), tokenizer, model).count() == 0


def test_shared_ends_of_long_and_short_agreements():
    draw = random.Random(4)
    for _ in range(500):
        size = draw.randrange(1, 400)
        base = draw.sample(range(size), size // 2)
        ends = [sorted({*base[: draw.choice([0, len(base) - 3, len(base)])], *draw.sample(range(1, size + 1), draw.randrange(min(size, 5))), size} - {0}) for _ in "ab"]
        expected = [[side.index(end) for end in sorted(set(ends[0]) & set(ends[1]))] for side in ends]
        lengths = [np.diff(side, prepend=0) for side in ends]
        if max(map(max, lengths)) < 256:
            assert token_alignment.shared_ends(*(side.astype("u1").tobytes() for side in lengths)).tolist() == expected
