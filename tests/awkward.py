"""A small dataset of edge cases. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from seqlake.schemas import METADATA_HEADER
from tests.support import mutate_sequence, random_sequence

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
HEADER = ",".join(METADATA_HEADER)
COUNTRIES = ["Côte d'Or", "Isles, The", "Zed", "zed", "Ålund", "𝔘topia", "ｱ", "", None]

TITLES = [
    "virus (A/x/y/7/2001(H5N2)) segment 4 hemagglutinin (HA) gene",
    "mut A>G SEGMENT \t 6, h05n01",
    "HA-NP=fusion gene H5N1v",
    "segment 9 segment 45 subsegment 3 Polymerase  Basic\t2",
    "PB1 and PB1-F2 genes, H123N1 H10N07",
    "M1 M2 matrix (A/short) H0N00",
    "PAø éHA NA_ _NP non-structural éH1N1",
    "A/a/very/" + "long/" * 20 + "name gene",
    "",
]


def make_edge_case_tables():
    rng = random.Random(7)
    sequences = _make_sequences(rng)
    members = _members(rng)
    return {
        "fasta_pages": _make_fasta_pages(rng),
        "metadata_files": _make_metadata_files(),
        "fasta_records": _records(rng, sequences),
        "metadata_rows": _metadata(rng),
        "curated_sequences": sequences,
        "similarity_links": _make_links(rng),
        "lineage_members": members,
        "model_scores": _make_scores(rng, members),
    }


def _make_sequences(rng):
    segment_seqs = []
    for segment in (1, 4, 6):
        for _ in range(4):
            base_seq = random_sequence(rng, rng.randint(500, 620))
            segment_seqs += [
                (segment, mutate_sequence(rng, base_seq, rng.randint(0, 2)))
                for _ in range(6)
            ]
    hot_seq = segment_seqs[0][1]
    segment_seqs += [(rng.choice([1, 4, None]), hot_seq) for _ in range(40)]
    segment_seqs += [(2, "A" * 500), (2, "A" * 501), (2, "AC" * 300), (None, "G" * 600)]
    segment_seqs += [
        (None, mutate_sequence(rng, hot_seq, 9)),
        (1, hot_seq[:300] + "NRØ" + hot_seq[303:]),
    ]
    isolates = [f"A/strain/{n}" for n in range(12)] + [
        " A/strain/1\t",
        "a/STRAIN/1",
        "\v",
        None,
    ]
    subtypes = (
        [f"H{n}N1" for n in range(1, 25)]
        + ["H3N2"] * 9
        + ["H99999999999N2", "mixed", None]
    )
    return [
        {
            "accession": f"{rng.choice('AZaÉ')}_{i}",
            "title": rng.choice(TITLES),
            "seq": seq,
            "segment": segment,
            "isolate": rng.choice(isolates),
            "subtype": rng.choice(subtypes),
            "host": None,
            "country": rng.choice(COUNTRIES),
            "region": rng.choice(["North", "South", None]),
            "collection_year": rng.choice([1999, 2000, 2010, None]),
        }
        for i, (segment, seq) in enumerate(segment_seqs)
    ]


def _records(rng, sequences):
    seq = random_sequence(rng, 600)
    texts = [
        ">",
        ">\n" + seq,
        ">.1 no accession\n" + seq,
        ">SHORT.1 x\nACGTACGTAC \n\n",
        ">SHORT.2 x\nACGTACGTACG",
        ">ONLY.1 a header without any line feed",
        ">>DOUBLE.1 starts with the marker\n" + seq,
        "> \tPAD.1\vpadded \r\n" + seq[:300].lower() + "\r\n\r\n " + seq[300:] + " \f",
        ">CR.1 a lone\rreturn\n" + seq[:9] + ">" + seq[9:],
        ">TIE.1 a\n" + seq,
        ">TIE.1 b\n" + "A" * 600,
        ">TIE.1 b\n" + "C" * 600,
        ">TIE.2 too long\n" + "C" * 2601,
        ">EDGE1.1 x\n" + seq[:499],
        ">EDGE2.1 x\n" + seq[:475] + "N" * 25,
        ">EDGE3.1 x\n" + seq[:474] + "N" * 26,
        ">HALF.1 shares that end in a five\n" + "G" * 2 + "N" + "A" * 1597,
    ]
    for i in range(60):
        mutated_seq = mutate_sequence(rng, seq, i % 3)
        wrapped_seq = "\n".join(
            mutated_seq[start : start + 70] for start in range(0, len(mutated_seq), 70)
        )
        texts.append(f">R{i % 50}.{i} {TITLES[i % len(TITLES)]}\n{wrapped_seq}\n")
    for row, length in zip(sequences[:3] + sequences[80:83], [500, 700, 640] * 2):
        texts.append(f">{row['accession']}.2 segment 8\n{(seq * 2)[:length]}\n")
    texts.append(f">0FIRST.1 copies stored letters\n{sequences[0]['seq']}")
    return [
        {
            "record_id": n,
            "file_name": f"seq_{n % 3}.fasta.gz",
            "landed_at": NOON,
            "raw_text": text,
        }
        for n, text in enumerate(texts + texts[-9:])
    ]


def _metadata(rng):
    values_by_column = {
        "accver_s": [f"R{n}.1" for n in range(25)]
        + ["R1", " R2.1", "LOST.1", ".1", "", None],
        "serotype_s": [
            "H5N2",
            "h05n02",
            "H5",
            "H5N2v",
            "mixed,H1N2,H6N2",
            " ",
            "",
            None,
        ],
        "segment_s": [
            "4",
            "NA",
            " ha\t",
            "RNA 7",
            "RNA  7",
            "segment 2",
            "MA",
            "9",
            "",
            None,
        ],
        "host_s": [
            'a "bird"',
            " padded ",
            "back\\slash\\",
            "two\r\nlines",
            "\t",
            '""',
            "#",
            None,
        ],
        "countryfull_s": ["Zed: town: part", " Ålund\t", ": nowhere", "", None],
        "region_s": ["North", "null", "\n", None],
        "collectiondate_s": [
            "2005-03-01T1",
            "2005-03",
            "2005",
            "2005\n",
            "Mar-2005",
            "٢٠٠٥",
            None,
        ],
        "isolate_s": ["A/x,y", "ends in return\r", None],
        "createdate_dt": ["2020-02-03T00"] * 9
        + ["1979-12", "1900-01", "1899-01", "2001-13", None],
        "definition_s": [
            "segment 4, part 2",
            "4_ 44 é5 (6)",
            'say "1"\nand 8',
            "",
            None,
        ],
    }
    rows = [
        {column: rng.choice(values) for column, values in values_by_column.items()}
        for _ in range(70)
    ]
    return [
        {**row, "file_name": "meta.csv", "landed_at": NOON} for row in rows + rows[:5]
    ]


def _make_fasta_pages(rng):
    def make_page(accession):
        return f">{accession}.1 A>G é\r\n{random_sequence(rng, 40)}\n>{accession}b.1 x\n{'acgt' * 9}"

    responses = [
        ("whole.fasta.gz", 2, 2, 0, make_page("W2") + "\n"),
        ("whole.fasta.gz", 1, 1, 0, make_page("W0") + "<ERROR>"),
        ("whole.fasta.gz", 1, 2, 5, make_page("LATE")),
        ("whole.fasta.gz", 1, 2, 1, make_page("W1")),
        ("whole.fasta.gz", 1, 2, 1, make_page("TIED")),
        ("whole.fasta.gz", 3, 2, 0, make_page("EXTRA")),
        ("whole.fasta.gz", 0, 2, 0, make_page("ZERO")),
        (
            "gap.fasta.gz",
            1,
            3,
            0,
            "text before the first record, at length\n" + make_page("G1"),
        ),
        ("gap.fasta.gz", 2, 3, 0, " \v\n"),
        ("gap.fasta.gz", 3, 3, 0, None),
        ("none.fasta.gz", 1, 1, 0, ""),
        ("../escape", 1, 1, 0, ">" + make_page("E1") + "<error>"),
        ("_hidden.gz", 1, 1, 0, "no record in this reply at all"),
    ]
    return [
        {
            "reply_id": reply_id,
            "file_name": file_name,
            "page_no": page_no,
            "page_count": page_count,
            "fetched_at": NOON + timedelta(hours=hours),
            "body": body,
        }
        for reply_id, (file_name, page_no, page_count, hours, body) in enumerate(
            responses
        )
    ]


def _make_metadata_files():
    prefix = "A1.1,H1N1,NA, host ,,,,,,,,"
    bodies = [
        None,
        "",
        "\n",
        f"{HEADER}\n{prefix}cut",
        "<html>AccVer_s</html>\n",
        f'"x,AccVer_s,y",b\n{prefix}\n',
        f"{HEADER}\n",
        f"{HEADER}\r{prefix}x\r",
        'b,"AccVer_s"\n1,2\n',
        f'{HEADER}\n{prefix}"a, ""b""\nc\\"\n{prefix}""\n#{prefix}é\n,,,,,,,,,,,\n',
        f'{HEADER}\r\n{prefix}"two\r\nlines"\r\n{prefix}\r\n{prefix} plain \r\n{prefix}mixed\n',
        f"{HEADER}\r\n{prefix}x\r\n\r\n \r\n{prefix}y\r\n",
        f"{HEADER}\n{prefix}x\n\n{prefix[:-1]}\n{prefix}x,\n{prefix}y\n",
        f'{HEADER}\n{prefix}x\n{prefix}"never closed\n{prefix}y\n',
        f'{HEADER}\nA2.1,"never closed\n{prefix}y\n',
        f'{HEADER}\n{prefix}5" wide\n{prefix}"a lone\rreturn"\n{prefix}"""quoted"""\n',
    ]
    return [
        {
            "attempt_id": attempt_id,
            "file_name": f"meta_{attempt_id // 3}.csv",
            "fetched_at": NOON - timedelta(hours=attempt_id % 2),
            "body": body,
        }
        for attempt_id, body in enumerate(bodies)
    ]


def _make_links(rng):
    chain = [f"C_{i:03d}" for i in range(70)]
    shuffled = rng.sample([f"S{i}" for i in range(70)], 70)
    edges = [(1, *pair) for pair in pairwise(chain)] + [
        (2, *pair) for pair in pairwise(shuffled)
    ]
    edges += [(2, "HUB", f"{rng.choice('AZé')}{i}") for i in range(60)]
    edges += [(3, chain[0], chain[5])]
    rows = [
        {
            "segment": s,
            "src": min(a, b),
            "dst": max(a, b),
            "similarity": rng.choice([0.9, 0.95, 1]),
        }
        for s, a, b in edges
    ]
    return rows + rows[::7]


def _members(rng):
    def make_member(strain, segment, lineage):
        return {
            "lineage_id": f"S_{segment}_x_{lineage}",
            "segment": segment,
            "strain": strain,
            "host": rng.choice(["duck", "Duck", "pig", "", None]),
            "country": rng.choice(COUNTRIES),
            "region": rng.choice(["North", "South", "West", None]),
            "collection_year": rng.choice([1990, 1991, 1991, 2003, None]),
        }

    strains = (f"s{rng.randrange(50)}" for _ in range(160))
    rows = [
        make_member(strain, rng.randint(1, 5), rng.randrange(5)) for strain in strains
    ]
    rows += [make_member("unknown", 1 + i % 8, i // 8) for i in range(400)]
    return [{"accession": f"M{i}", **row} for i, row in enumerate(rows)]


def _make_scores(rng, members):
    def make_label_scores():
        labels = rng.choices(
            ["H1N1", "H3N2", "OTHER", "h1n1", "4", None], k=rng.randint(0, 5)
        )
        probabilities = [0.0, 0.1, 0.4005, 0.8, 0.8001, 0.9, 1.0, float("nan"), None]
        scores = [
            {"label": label, "probability": rng.choice(probabilities)}
            for label in labels
        ]
        return rng.choice([scores, scores, scores, [*scores, None], None])

    rows = [
        {
            "accession": rng.choice([rng.choice(members)["accession"], "NOWHERE"]),
            "task": rng.choice(["segment", "subtype_internal"]),
            "algorithm": rng.choice(["naive_bayes", "random_forest", "guessing"]),
            "actual": rng.choice(["H1N1", "H3N2", "never listed", None]),
            "scores": make_label_scores(),
        }
        for _ in range(300)
    ]
    return rows + rows[:20]
