"""Synthetic text generators and brute-force reference implementations for the corpus tests."""

from fractions import Fraction
from itertools import combinations

import duckdb
from pyspark.sql.functions import lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row row_no node count score n_lines n_words n_tokens n_shingles spans terms found draw "
    "label original clean_text removed_lines component_id base_score lang_pred shard vector"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "É İ ß 漢字 😀  z\x1c\x00", "A\vB\fC"]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def generate_random_words(rng, count, alphabet="abcdefghijklmnop"):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


def compute_jaccard_edges(sets_by_key, threshold):
    """Return the Jaccard similarity of each pair of keys whose sets meet the threshold."""
    edges = {}
    exact_threshold = Fraction(str(threshold))
    for (key_a, set_a), (key_b, set_b) in combinations(sorted(sets_by_key.items()), 2):
        if (
            set_a
            and set_b
            and len(set_a & set_b) >= exact_threshold * len(set_a | set_b)
        ):
            edges[key_a, key_b] = len(set_a & set_b) / len(set_a | set_b)
    return edges


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
