"""Simple, unoptimized reference implementations of the operators."""

import base64
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes, edges) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def compute_source_targets(
    sizes: dict, weights: dict, budget: float = 1, max_repeats: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget, total_weight = budget * sum(sizes.values()) - sum(
            capped.values()
        ), sum(map(weights.get, uncapped))
        shares = {
            source: remaining_budget * weights[source] / (total_weight or 1)
            for source in uncapped
        }
        newly_capped = {
            s: float(max_repeats * sizes[s])
            for s in uncapped
            if shares[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def shingles(text: str | None) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def group_duplicate_documents(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    docs_with_id = [
        (doc_id, shingle_set)
        for (doc_id, _), shingle_set in zip(rows, shingle_sets)
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(docs_with_id, 2)
        if (n_common := len(left & right))
        and 100 * n_common >= 75 * (len(left) + len(right) - n_common)
    ]
    component_ids = connected_components(dict(docs_with_id), edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids.get(doc_id),
            component_ids.get(doc_id) == doc_id,
        )
        for (doc_id, _), shingle_set in zip(rows, shingle_sets)
    ]


def group_duplicate_vectors(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    blocks = defaultdict(list)
    degrees = Counter()
    edges = []
    for i, (vec_id, vector, label) in enumerate(rows):
        if None not in (vec_id, vector, label) and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                blocks[label, len(vector)].append(i)
    for row_indices in blocks.values():
        vectors = np.array([rows[i][1] for i in row_indices])
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        for a, b in np.array(row_indices)[
            np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1))
        ]:
            degrees.update([a, b])
            edges.append((rows[a][0], rows[b][0]))
    component_ids = connected_components({row[0] for row in rows} - {None}, edges)
    return [
        (
            vec_id,
            degrees[i],
            component_ids.get(vec_id),
            component_ids.get(vec_id) == vec_id,
        )
        for i, (vec_id, _, _) in enumerate(rows)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def compute_line_verdicts(rows: list[tuple]) -> list[tuple]:
    """Return the quality metrics, keep decision and removed lines for each `(doc_id, text, host)` row."""

    def normalize_line(line):
        return " ".join(
            split_words(re.sub(f"[{re.escape(string.punctuation)}]", "", line.lower()))
        )

    distinct_docs = {(text, host) for _, text, host in rows}
    docs_per_host = Counter(host for _, host in distinct_docs)
    docs_per_line = Counter(
        (host, line)
        for text, host in distinct_docs
        for line in set(map(normalize_line, (text or "").split("\n")))
    )
    verdicts = []
    for doc_id, text, host in rows:
        lines, metrics = (text or "").split("\n"), compute_quality_metrics(text)
        counts = [
            docs_per_line[host, line] if line else 0
            for line in map(normalize_line, lines)
        ]
        removed_indices = [
            i
            for i, n in enumerate(counts)
            if n > 10 or (n >= 3 and n > 0.3 * docs_per_host[host])
        ]
        n_remaining_words = metrics[0] - sum(
            len(split_words(lines[i])) for i in removed_indices
        )
        is_kept = (
            not metrics[-1]
            and n_remaining_words >= 20
            and n_remaining_words >= metrics[0] / 4
        )
        verdicts.append((doc_id, *metrics, is_kept, n_remaining_words, removed_indices))
    return verdicts


def find_plaintext_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def byte_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = Path(tokenizer_path(name)).read_text().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(
    texts: list[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    encodings = tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]
