"""Reference data for the eight viral genome segments and their aliases."""

from typing import NamedTuple


class Segment(NamedTuple):
    number: int
    gene: str
    full_name: str
    field_names: tuple[str, ...]
    header_names: tuple[str, ...]


# The eight segments, with the gene names used for them in metadata fields and in record headers.
SEGMENTS = (
    Segment(1, "PB2", "polymerase basic 2", ("PB2",), ("PB2", "polymerase basic 2")),
    Segment(2, "PB1", "polymerase basic 1", ("PB1",), ("PB1", "polymerase basic 1")),
    Segment(3, "PA", "polymerase acidic", ("PA",), ("PA", "polymerase acidic")),
    Segment(
        4, "HA", "hemagglutinin", ("HA",), ("HA", "hemagglutinin", "haemagglutinin")
    ),
    Segment(5, "NP", "nucleoprotein", ("NP",), ("NP", "nucleoprotein", "nucleocapsid")),
    Segment(6, "NA", "neuraminidase", ("NA",), ("NA", "neuraminidase")),
    Segment(
        7, "M", "matrix", ("M", "MA", "M1", "M2", "MP"), ("M1", "M2", "MP", "matrix")
    ),
    Segment(
        8,
        "NS",
        "nonstructural",
        ("NS", "NS1", "NS2"),
        ("NS1", "NS2", "nonstructural", "non-structural"),
    ),
)

ALL_SEGMENTS = tuple(segment.number for segment in SEGMENTS)

# The subtype is determined by the two surface genes (HA and NA), not by the internal genes.
SURFACE_SEGMENTS = (4, 6)
INTERNAL_SEGMENTS = (1, 2, 3, 5, 7, 8)

# Sentinel for an unknown segment where null is unsuitable, such as in partition paths.
UNKNOWN_SEGMENT = -1
