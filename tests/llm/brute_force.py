"""Plain Python reference implementations of the exact operators, written for simplicity rather than scale."""

from __future__ import annotations

import base64
import math
import os
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

VOCABULARY_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Rule name -> (regex, capture group to measure, minimum length of that group).
BASE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def quantize_embeddings(embeddings: Sequence[dict]) -> list[tuple[int, list[int]]]:
    return [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]


def top_k_matches(
    queries: Sequence[tuple], vectors: Sequence[tuple], k: int
) -> list[dict]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in vectors
            if key != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            results.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": -score}
            )
    return results


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (rule, *match.span())
        for rule, (pattern, group, min_length) in BASE_SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def secret_findings(docs: Sequence[dict]) -> list[dict]:
    results = []
    for doc in docs:
        spans = base_secrets(doc["text"])
        counts = {
            f"n_{rule}": sum(span[0] == rule for span in spans)
            for rule in BASE_SECRET_RULES
        }
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        results.append(
            {"doc_id": doc["doc_id"], **counts, "base_sha256": digest(serialized_spans)}
        )
    return results


def token_round_trip(docs: Sequence[dict]) -> list[dict]:
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    batch_ids = [
        enc.ids
        for enc in tokenizer.encode_batch(
            [doc["text"] or "" for doc in docs], add_special_tokens=False
        )
    ]
    return [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": digest(decoded),
        }
        for doc, token_ids, decoded in zip(
            docs,
            batch_ids,
            tokenizer.decode_batch(batch_ids, skip_special_tokens=False),
        )
    ]


def remove_repeated_spans(docs: Sequence[dict], window: int) -> list[dict]:
    min_doc_id = defaultdict(lambda: math.inf)
    for doc in docs:
        for ngram in (
            word_ngrams(split_words(doc["text"]), window)
            if doc["doc_id"] is not None
            else ()
        ):
            min_doc_id[ngram] = min(min_doc_id[ngram], doc["doc_id"])
    results = []
    for doc in docs:
        words, removed_positions = split_words(doc["text"]), set()
        for start, ngram in enumerate(word_ngrams(words, window)):
            if doc["doc_id"] is not None and min_doc_id[ngram] < doc["doc_id"]:
                removed_positions.update(range(start, start + window))
        deduplicated = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append(
            {
                "doc_id": doc["doc_id"],
                "n_words": len(words),
                "n_removed": len(removed_positions),
                "kept": deduplicated,
            }
        )
    return results


def find_near_duplicate_groups(
    docs: Sequence[dict], shingle_size: int, threshold: float
) -> list[dict]:
    """Group documents into connected components by shingle Jaccard similarity. Assumes unique document ids."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc in docs:
        words = split_words((doc["text"] or "").encode().lower().decode())
        shingle_sets[doc["doc_id"]] = (
            set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        )
        for shingle in shingle_sets[doc["doc_id"]]:
            inverted_index[shingle].append(doc["doc_id"])
    adjacency, (num, denom) = {}, Fraction(str(threshold)).as_integer_ratio()
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        adjacency[doc_id] = {
            other
            for other, n in overlaps.items()
            if n * denom >= num * (len(shingles) + len(shingle_sets[other]) - n)
        }
    components = {}
    for doc_id in sorted(shingle_sets):
        frontier = {doc_id} - components.keys()
        while frontier:
            components.update(dict.fromkeys(frontier, doc_id))
            frontier = {
                other
                for node in frontier
                for other in adjacency[node]
                if other not in components
            }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": components[doc_id],
            "n_links": len(adjacency[doc_id]),
        }
        for doc_id, shingles in shingle_sets.items()
    ]


def mix_targets(docs: Sequence[dict]) -> dict[str | None, float]:
    word_counts = Counter()
    for doc in docs:
        word_counts[doc["source"]] += len(split_words(doc["text"]))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets, budget = {}, Fraction(3, 2) * word_counts.total()
    while capped := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * word_counts[source]
    ]:
        for source in capped:
            targets[source], budget = (
                2.0 * word_counts[source],
                budget - 2 * word_counts[source],
            )
            del weights[source]
    return targets | {
        source: float(budget * weight / sum(weights.values()))
        for source, weight in weights.items()
    }


def tokenize_with_both(
    texts: Sequence[str | None],
) -> list[tuple[dict[int, int], dict[int, int]]]:
    """For each text, return one mapping per tokenizer from end byte offset to token id."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    b = SentencePieceProcessor(f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    with open(f"{folder}/byte_bpe_50k.tiktoken") as ranks_file:
        a_bytes = [base64.b64decode(line.split()[0]) for line in ranks_file]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )
        for piece in map(b.id_to_piece, range(len(b)))
    ]
    results = []
    for text, encoded in zip(
        texts, a.encode_batch([f" {text}" for text in texts], add_special_tokens=False)
    ):
        encodings = [(encoded.ids, a_bytes), (b.encode(text or ""), b_bytes)]
        lossless = text and all(
            b"".join(vocab[i] for i in ids) == f" {text}".encode()
            for ids, vocab in encodings
        )
        ids_by_end = (
            dict(zip(accumulate(len(vocab[i]) for i in ids), ids)) if lossless else {}
            for ids, vocab in encodings
        )
        results.append(tuple(ids_by_end))
    return results


def token_alignment(docs: Sequence[dict]) -> list[dict]:
    tokens = tokenize_with_both([doc["text"] for doc in docs])
    links = [[(a[end], b[end]) for end in a if end in b] for a, b in tokens]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    results = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc, (a, b), doc_links in zip(docs, tokens, links):
        serialized_ids = (
            "".join(f"{ids[end]}{';' if end in a and end in b else ','}" for end in ids)
            for ids in (a, b)
        )
        groups = ";".join(
            map("|".join, zip(*(side.split(";")[:-1] for side in serialized_ids)))
        )
        results.append(
            {
                "doc_id": doc["doc_id"],
                "n_a": len(a),
                "n_b": len(b),
                "n_groups": len(doc_links),
                "n_links": len(doc_links),
                "n_best": sum(
                    counts[link] == max_counts[link[1]] for link in doc_links
                ),
                "count_sum": sum(counts[link] for link in doc_links),
                "groups_sha256": groups and digest(groups),
            }
        )
    return results


def group_conversations(rows: Sequence[dict]) -> dict[int, list[tuple[str, str]]]:
    turns_by_id = defaultdict(list)
    for row in rows:
        turns_by_id[row["conv_id"]].append(
            (
                row["turn"] is not None,
                row["turn"] or 0,
                row["role"] or "",
                row["text"] or "",
            )
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
        if conv_id is not None
    }


def prefix_trie(conversations: Mapping[int, Sequence[tuple[str, str]]]) -> list[dict]:
    ids_by_node = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            ids_by_node[tuple(conversations[conv_id][:depth])].append(conv_id)
    for node in ids_by_node:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return [
        {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_node[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": sum(len(other) == len(node) + 1 for other in subtrees[node]),
            "n_leaves": sum(len(subtrees[other]) == 1 for other in subtrees[node]),
            "saved_tokens": sum(
                (len(ids_by_node[other]) - 1) * len(other[-1][1].encode())
                for other in subtrees[node]
                if other
            ),
            "ends_sha256": digest(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        }
        for node, conv_ids in ids_by_node.items()
    ]
