"""Small synthetic tables covering edge cases. Each has a hot key with about a third of the rows.

Corrupt files and malformed JSON are intentional.
"""

import json
import math
import random

from tests.support import at, make_invoice, point

HOT_TEXT = "Shipping and handling"
EDGE_CASE_TEXTS = [
    "",
    " Bolt\tM6  BRAND#7 x 2 @ 3 ",
    "two\nlines \x0b brand#1\ntail",
    "Nut\xa0Brand#4",
    "brand#5 first",
    'quote " and \\ slash',
    "caf\xe9",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "ÄPFEL 箱 📦",
    "\N{FULLWIDTH TILDE}",
    "long " * 800,
]
CHAINED_TEXTS = [f"Chain link {number} Brand#{number}" for number in range(40)]
DUPLICATE_VECTOR_TEXTS = [f"Twin {number}" for number in range(45)]
CLUSTERED_TEXTS = [f"Cloud {number}" for number in range(40)]
INVALID_VECTORS = {
    "null vector": None,
    "empty vector": [],
    "short vector": [1.0] * 63,
    "long vector": [1.0] * 65,
    "vector with a null": point(None),
    "vector with a NaN": point(math.nan),
    "infinite vector": point(-math.inf),
    "too large for float32": point(1e39),
}


def tables(seed=7):
    """Generate the rows of every input table, deterministically for a given seed."""
    rng = random.Random(seed)
    vectors = _vectors(rng)

    def sample_texts(count):
        pool = (
            [*vectors] * 4
            + [HOT_TEXT] * 2 * len(vectors)
            + [*INVALID_VECTORS, "never embedded"]
        )
        return rng.choices(pool, k=count)

    catalog = _make_catalog(rng, vectors)
    return {
        "item_vectors": [*vectors.items(), *INVALID_VECTORS.items()],
        "catalog_entries": catalog,
        "landing_files": _make_landing_files(rng, sample_texts),
        "extracted_items": _add_duplicates(
            rng, _make_extracted_items(rng, sample_texts)
        ),
        "invoice_items": _make_invoice_items(rng, sample_texts),
        "extraction_replies": _add_duplicates(
            rng, _make_extraction_replies(sample_texts)
        ),
        "naming_replies": _add_duplicates(rng, _make_naming_replies(sample_texts)),
        "pending_writes": _add_duplicates(rng, _make_pending_writes(sample_texts)),
        "pending_entries": _add_duplicates(rng, _make_pending_entries(vectors)),
        "legacy_stores": _make_legacy_stores(rng, vectors),
        "match_reviews": [
            (i, at(hours=i), text, rng.choice([None, 9999, *range(0, 180, 3)]), verdict)
            for i, text in enumerate(sample_texts(300))
            for verdict in [rng.choice([True, False, None])]
        ],
    }


def _vectors(rng):
    def sample_near(*centre):
        return point(*centre, *(rng.gauss(0, 0.15) for _ in range(4)))

    return {
        HOT_TEXT: point(0.0, 0.0, 5.0),
        "huge": point(3e38, -3e38),
        "far and large": point(4096.0, 0.1),
        "next to far and large": point(4096.0, 0.3),
        "zero": point(),
        "minus zero": point(-0.0),
        "just inside": point(0.0, -3.0, 0.333333),
        "just outside": point(0.0, -3.0, -0.333335),
        **{text: sample_near(-2.0, i % 4) for i, text in enumerate(EDGE_CASE_TEXTS)},
        **{text: point(1 + 0.25 * i) for i, text in enumerate(CHAINED_TEXTS)},
        **dict.fromkeys(DUPLICATE_VECTOR_TEXTS, point(0.0, 2.0, 0.1)),
        **{text: sample_near(3.0, 3.0) for text in CLUSTERED_TEXTS},
    }


def _make_catalog(rng, vectors):
    entries = [
        (text, rng.choice([text, "", "Thing"]), vectors[text])
        for text in EDGE_CASE_TEXTS[:6] * 2
    ]
    entries += [
        (text, f"Cloud {rng.randrange(3)}", vectors[text])
        for text in CLUSTERED_TEXTS[:6]
    ]
    entries += [(f"Copy {n}", f"Copy {n % 4}", point(0.0, 2.0)) for n in range(30)]
    entries += [(f"Step {n}", f"Step {n % 2}", point(0.3 * n, 9.0)) for n in range(30)]
    entries += [
        ("short", "short", [1.0]),
        ("NaN", "NaN", point(math.nan)),
        ("zero", "Zero", point()),
        ("minus zero", "Minus zero", point(-0.0)),
        ("centre", "Centre", point(0.0, -3.0)),
        ("left", "Left", point(-0.25, 0.0, 5.0)),
        ("right", "Right", point(0.25, 0.0, 5.0)),
        ("far and large", "Large", vectors["far and large"]),
    ]
    rng.shuffle(entries)
    return [(3 * i, *entry) for i, entry in enumerate(entries)]


def _make_landing_files(rng, sample_texts):
    edge_case_lines = (
        "PDF:1 x a @ 1\r\n2 x b\rc @ 2\n-1 x no @ 3\n3 x  @ 4\n4 x no @ 5 \n5 x d x e @ 6 @ .\n"
        "\N{FULLWIDTH DIGIT THREE} x no @ 1\n6 x f\x85g @ 7\n7 x no @ 8\r\r\n8 x h @ 9\f9 x i @ 1"
    )
    files = [
        (
            "file:/in/a.tar.PDF",
            make_invoice(
                HOT_TEXT, CHAINED_TEXTS[0], CHAINED_TEXTS[0], CHAINED_TEXTS[1]
            ),
        ),
        ("file:///in/x y%20.JPEG", make_invoice(CLUSTERED_TEXTS[9], prefix="IMG:")),
        (
            "hdfs://store/in.d/scan.pdf",
            make_invoice(CLUSTERED_TEXTS[10], prefix="SCAN:\x1c\xa0"),
        ),
        ("file:in/misnamed.png", make_invoice(HOT_TEXT)),
        ("near misses.pdf", edge_case_lines.encode()),
        ("file:/in/pages.pdf", b"PDF:\f1 x zero @ 1\f \xc2\xa0\f\f2 x huge @ 2\f"),
        ("file:/in/blank.pdf", b"PDF: \f\n"),
        ("file:/in/letter.pdf", b"PDF:Dear customer"),
        ("file:/in/bad byte.pdf", make_invoice(HOT_TEXT) + b"\xff"),
        ("file:/in/surrogate.png", b"IMG:\xed\xa0\x80"),
        ("file:/in/null.pdf", None),
        ("file:/in/empty.pdf", b""),
        *(
            (f"file:/in.pdf/{name}", make_invoice(HOT_TEXT))
            for name in (".pdf", "..pdf", "pdf", "a.", "a.pdf ")
        ),
    ]
    files += [
        (f"file:/chain/{n}.pdf", make_invoice(text))
        for n, text in enumerate(CHAINED_TEXTS[:14])
    ]
    shuffled_files = [
        (f"file:/{n}/invoice.pdf", make_invoice(*sample_texts(rng.randint(1, 6))))
        for n in range(30)
    ]
    shuffled_files += [
        (f"file:/copies/{n}.pdf", make_invoice(HOT_TEXT, DUPLICATE_VECTOR_TEXTS[0]))
        for n in range(45)
    ]
    shuffled_files += [
        ("file:/in/again.pdf", make_invoice(*sample_texts(1))) for _ in range(45)
    ]
    rng.shuffle(shuffled_files)
    mtimes = [at(), at(days=-30), at(days=-30, microseconds=-1)] + [at()] * (
        len(files) - 3
    )
    mtimes += [
        at(days=rng.choice([-400, 1, 2, 3, 20, 31]), seconds=0.7)
        for _ in shuffled_files
    ]
    rows = [
        (7 * i, path, mtime, at(hours=5 * i), len(content or "?"), content)
        for i, ((path, content), mtime) in enumerate(
            zip(files + shuffled_files, mtimes)
        )
    ]
    rng.shuffle(rows)
    return rows


def _make_extracted_items(rng, sample_texts):
    files = [[text] for text in CHAINED_TEXTS[:16]] + [
        sample_texts(rng.randint(1, 6)) for _ in range(60)
    ]
    files.insert(
        40,
        rng.choices(
            [
                HOT_TEXT,
                *DUPLICATE_VECTOR_TEXTS,
                *CLUSTERED_TEXTS[25:],
                *EDGE_CASE_TEXTS,
            ],
            k=110,
        ),
    )
    return [
        (
            10**12 + 11 * file_index,
            2 * position,
            text,
            at(hours=day * 24 + rng.randint(0, 26)),
        )
        for file_index, items in enumerate(files)
        for day in [file_index // 4 - rng.choice([0, 0, 5])]
        for position, text in enumerate(items)
    ]


def _make_invoice_items(rng, sample_texts):
    writes = [
        (f"{n % 9}.pdf", at(hours=31 * n), sample_texts(rng.randint(1, 8)))
        for n in range(50)
    ]
    writes += [("giant.pdf", at(microseconds=-1), sample_texts(150))]
    writes += [
        ("retried.pdf", at(minutes=40 * n), [HOT_TEXT, "zero"][:: (-1) ** n])
        for n in range(20)
    ]
    writes += [
        ("edge.pdf", at(hours=1), ["a", "a", "b"]),
        ("edge.pdf", at(hours=1, minutes=1), ["a", "b", "b"]),
        ("edge.pdf", at(hours=2), ["b", "a", "a"]),
        ("edge.pdf", at(hours=3, microseconds=1), ["a", "a", "b"]),
        ("Edge.pdf ", at(hours=1, minutes=2), ["a", "a", "b"]),
    ]
    rows = [
        (file_name, ingestion_time, text, rng.choice([text, text, "", "Thing"]), method)
        for file_name, ingestion_time, items in writes
        for text in items
        for method in [rng.choice(["VECTORSTORE", "VECTORSTORE", "LLM", "llm"])]
    ]
    rng.shuffle(rows)
    return [(5 + 2 * i, *row) for i, row in enumerate(rows)]


def _make_malformed_documents(key, element):
    valid_json = json.dumps({key: [element]})
    documents = [
        {key: []},
        {key: None},
        {key.upper(): [element]},
        [element],
        {key: element},
    ]
    documents += [
        {key: [element, invalid_element]} for invalid_element in (1, None, {}, [])
    ]
    invalid_bodies = [
        None,
        "",
        "Sorry.",
        valid_json[:-1],
        f"{valid_json} Done.",
        f"```json\n{valid_json}\n```",
    ]
    return [
        *map(json.dumps, documents),
        *invalid_bodies,
        valid_json.replace('"', "'"),
        f" \n{valid_json}\t",
    ]


def _make_extraction_replies(sample_texts):
    calls = [
        ("1 x Bolt @ 1", body) for body in _make_malformed_documents("items", "bolt")
    ]
    for _ in range(25):
        items = sample_texts(4)
        reply_items = [
            items[0].upper(),
            items[1].replace(" ", " \t"),
            items[2],
            items[2],
            " ",
            "made up",
        ]
        calls.append(
            (
                make_invoice(*items, prefix="\n").decode(),
                json.dumps({"n": 1, "items": reply_items}),
            )
        )
    return [(i, at(hours=7 * i), *call) for i, call in enumerate(calls)]


def _make_naming_replies(sample_texts):
    mapping = {"raw_item": "Bolt", "processed_item": "bolt"}
    calls = [
        (["Bolt", None, "bolt"], body)
        for body in _make_malformed_documents("mappings", mapping)
    ]
    calls += [
        ([], None),
        (["Bolt"], json.dumps({"mappings": [{**mapping, "processed_item": 1}]})),
    ]
    for _ in range(25):
        a, b, c, d = sample_texts(4)
        pairs = [(a, "first"), (b, ""), (c, c), ("unasked", "x"), (a, "last")]
        reply_mappings = [
            {"raw_item": raw, "processed_item": name, "extra": 1} for raw, name in pairs
        ]
        calls.append(([a, b, a, c, d], json.dumps({"mappings": reply_mappings})))
    return [(i, at(hours=7 * i), *call) for i, call in enumerate(calls)]


def _make_invalid_lists(a, b, c):
    return [
        ([], [], []),
        (None, [b], [c]),
        ([a], [b], None),
        ([a, a], [b, b], [c]),
        ([a], [b, b], [c, c]),
        ([a, None], [b, b], [c, c]),
        ([a], [b], [None]),
    ]


def _make_pending_writes(sample_texts):
    writes = [("a.pdf", at(), *lists) for lists in _make_invalid_lists("a", "b", "LLM")]
    writes += [
        (None, at(), ["a"], ["b"], ["LLM"]),
        ("a.pdf", None, ["a"], ["b"], ["LLM"]),
    ]
    for size in (1, 3, 70, 2, 9, 5):
        writes.insert(
            size % 7,
            ("", at(days=size), sample_texts(size), sample_texts(size), ["any"] * size),
        )
    return [(4 * i, *write) for i, write in enumerate(writes)]


def _make_pending_entries(vectors):
    additions = _make_invalid_lists("a", "b", point(1.0))
    additions += [
        (["a", "b"], ["a", "b"], [point(), invalid_vector])
        for invalid_vector in INVALID_VECTORS.values()
    ]
    for position, names in enumerate(
        [EDGE_CASE_TEXTS, CLUSTERED_TEXTS, ["huge"], [HOT_TEXT, HOT_TEXT]]
    ):
        additions.insert(
            3 * position, (names, [""] * len(names), [vectors[name] for name in names])
        )
    return [(4 * i, *addition) for i, addition in enumerate(additions)]


def _make_legacy_stores(rng, vectors):
    def make_names_json(texts):
        items = [
            {"raw_item_name": text, "processed_item_name": text[:7]} for text in texts
        ]
        return json.dumps({"items": items}, indent=2)

    name_pair = {"raw_item_name": "a", "processed_item_name": "b"}
    stores = [
        (body, [point(7.0, 7.0)])
        for body in _make_malformed_documents("items", name_pair)
    ]
    stores += [
        (None, None),
        (None, []),
        (make_names_json([]), None),
        (make_names_json("a"), None),
        (make_names_json("ab"), [point()]),
    ]
    stores += [
        (make_names_json("a"), [invalid_vector])
        for invalid_vector in (None, [1.0], point(math.nan))
    ]
    for size in (3, 8, 60, 1, 12, 7, 9, 20):
        stored_texts = rng.choices([*vectors], k=size)
        stores.append(
            (make_names_json(stored_texts), [vectors[text] for text in stored_texts])
        )
    stores.append((make_names_json([HOT_TEXT]), [point(-9.0)]))
    return [(5 * i, *store) for i, store in enumerate(stores)]


def _add_duplicates(rng, rows):
    rows_with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + rows[-1:] * (len(rows) // 2)
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
