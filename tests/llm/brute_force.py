"""Brute-force reference implementations of the corpus operators, used to validate the Spark jobs."""

import base64
import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from kerbline.llm.byte_bpe import SPLIT_PATTERN
from kerbline.llm.corpus import tokenizer_path


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_contamination(
    docs: Iterable[tuple], items: Iterable[tuple], ngram_size: int
) -> list[tuple]:
    """Return each document's ID, word count, contaminated word count and sorted matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index[item_words[start : start + ngram_size]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in docs:
        doc_words = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(doc_words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def maximal_matches(left, right) -> set[tuple[int, int, int]]:
    """Return (left start, right start, length) for every maximal exact match between two sequences."""
    matches = set()
    for i in range(len(left)):
        for j in range(len(right)):
            length = 0
            max_length = min(len(left) - i, len(right) - j)
            while length < max_length and left[i + length] == right[j + length]:
                length += 1
            if length and not (i and j and left[i - 1] == right[j - 1]):
                matches.add((i, j, length))
    return matches


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(tokens[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def top_inner_products(
    queries: Iterable[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scored if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return results


def extract_article_text(page: str | None) -> str:
    """Extract the text of a sample page's single ``<article>`` element."""
    article_match = re.search("<article>(.*?)(</article>|$)", page or "", re.DOTALL)
    plain_text = re.sub(
        "<[^>]*>", " ", re.sub("</?b>", "", article_match[1] if article_match else "")
    )
    return " ".join(html.unescape(plain_text).split())


@cache
def rank_encoding(
    file_name: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(file_name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        file_name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def json_tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(file_name))


def json_ids(text: str | None, file_name: str = "word_bpe_49k.json") -> list[int]:
    return json_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids
