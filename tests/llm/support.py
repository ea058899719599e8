"""Shared helpers for building synthetic documents in the corpus tests."""

import itertools
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng, num_words, alphabet="abcdefghijklmnop"):
    """Generate text from random lowercase words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    )


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def connected_component_ids(num_nodes, has_edge):
    """Return the smallest node index in each node's connected component."""
    component_ids = list(range(num_nodes))
    for i, j in itertools.combinations(range(num_nodes), 2):
        if component_ids[i] != component_ids[j] and has_edge(i, j):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if value == high else value for value in component_ids]
    return component_ids
