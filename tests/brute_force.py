"""Sequential brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import hashlib
import re
import unicodedata
from collections import defaultdict
from datetime import timedelta

import numpy as np

from itemflow.plans.documents_sql import INVOICE_ITEMS
from itemflow.plans.inputs_sql import FILES_CTE
from tests.support import run_sql, read_stored_rows


def usable(vector):
    """Return the vector rounded to float32 precision as a float64 array, or None if it is invalid."""
    if vector is None or len(vector) != 64 or None in vector:
        return None
    with np.errstate(over="ignore"):
        rounded = np.array(vector).astype(np.float32).astype(np.float64)
    return rounded if np.isfinite(rounded).all() else None


def squared_distances(vector, candidates):
    return np.floor(((candidates - vector) ** 2).sum(axis=1) * 1e6 + 0.5) / 1e6


def rule_name(text):
    return re.split(r"\s+brand#\d", text.lower(), flags=re.ASCII)[0]


def trigrams(text):
    normalized = "".join(
        c if unicodedata.category(c)[0] in "LN" else " " for c in text.lower()
    )
    padded = f" {' '.join(normalized.split())} "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def trigram_vector(text):
    counts = np.zeros(256)
    for trigram in trigrams(text):
        counts[hashlib.md5(trigram.encode()).digest()[0]] += 1
    return (
        (counts / (np.linalg.norm(counts) or 1)).astype(np.float32).astype(np.float64)
    )


def load_recorded_vectors(data_dir):
    vectors = {
        row["raw_item"]: usable(row["embedding"])
        for row in read_stored_rows(data_dir, "item_vectors")
    }
    return {text: vector for text, vector in vectors.items() if vector is not None}


class BruteForceCatalog:
    """An in-memory catalog searched by linear scan."""

    def __init__(self, rows=()):
        self.size = len(rows)
        self.next_id = max((row["entry_id"] for row in rows), default=-1) + 1
        self.labels = []
        self.vectors = []
        self._stacked = []
        self._scores = {}
        for row in sorted(rows, key=lambda row: row["entry_id"]):
            if (vector := usable(row["embedding"])) is not None:
                self.labels.append((row["entry_id"], row["processed_item_name"]))
                self.vectors.append(vector)

    @classmethod
    def of(cls, data_dir):
        return cls(read_stored_rows(data_dir, "catalog_entries"))

    def similarities(self, vector):
        scores = self._scores.get(tuple(vector), np.zeros(0))
        if len(new_vectors := self._matrix()[len(scores) :]):
            scores = self._scores[tuple(vector)] = np.append(
                scores, 1 / (1 + squared_distances(vector, new_vectors))
            )
        return scores

    def _matrix(self):
        if new_vectors := self.vectors[len(self._stacked) :]:
            self._stacked = (
                np.vstack([self._stacked, new_vectors])
                if len(self._stacked)
                else np.array(new_vectors)
            )
        return self._stacked

    def match(self, vector, threshold=0.9):
        """Return the nearest entry's ID and name, or None if its similarity is below `threshold`."""
        scores = self.similarities(vector)
        return (
            self.labels[scores.argmax()] if scores.max(initial=0) >= threshold else None
        )

    def add(self, name, vector):
        self.labels.append((self.next_id, name))
        self.vectors.append(vector)
        self.size, self.next_id = self.size + 1, self.next_id + 1
        return self.labels[-1]

    def resolve(self, names, vectors, threshold=0.9):
        """Match one file's items, then add the unmatched ones. Return (name, method, entry ID) per item."""
        resolved = []
        matches = [self.match(vector, threshold) for vector in vectors]
        for name, vector, match in zip(names, vectors, matches):
            entry_id, resolved_name = match or self.add(name, vector)
            resolved.append(
                (resolved_name, "VECTORSTORE" if match else "LLM", entry_id)
            )
        return resolved


def load_valid_files(data_dir, vectors):
    """Return sorted, deduplicated extracted rows for each file whose items all have a vector."""
    files = defaultdict(dict)
    for row in read_stored_rows(data_dir, "extracted_items"):
        files[row["file_seq"]][row["item_pos"]] = row
    sorted_files = (
        [rows[position] for position in sorted(rows)]
        for _, rows in sorted(files.items())
    )
    return [
        rows for rows in sorted_files if all(row["raw_item"] in vectors for row in rows)
    ]


def resolve_by_file(data_dir, catalog, threshold=0.9):
    vectors = load_recorded_vectors(data_dir)
    result = []
    for rows in load_valid_files(data_dir, vectors):
        texts = [row["raw_item"] for row in rows]
        resolutions = catalog.resolve(
            map(rule_name, texts), [vectors[text] for text in texts], threshold
        )
        result += [
            (row["file_seq"], row["item_pos"], row["raw_item"], *resolution)
            for row, resolution in zip(rows, resolutions)
        ]
    return result


def resolve_by_day(data_dir):
    vectors = load_recorded_vectors(data_dir)
    catalog = BruteForceCatalog.of(data_dir)
    rows_by_day = defaultdict(list)
    for rows in load_valid_files(data_dir, vectors):
        rows_by_day[min(row["extracted_time"] for row in rows).date()] += rows
    result = []
    for day, rows in sorted(rows_by_day.items()):
        texts = list(dict.fromkeys(row["raw_item"] for row in rows))
        resolutions = catalog.resolve(
            map(rule_name, texts), [vectors[text] for text in texts]
        )
        resolution_by_text = dict(zip(texts, resolutions))
        for row in rows:
            text = row["raw_item"]
            result.append(
                (row["file_seq"], row["item_pos"], day, text, *resolution_by_text[text])
            )
    return result


def ingest(data_dir, catalog, embed, first_id, max_age_days=None):
    """Return the new item rows, each with its catalog entry ID, and the file report."""
    items_by_file = defaultdict(list)
    for row in run_sql(f"{INVOICE_ITEMS} ORDER BY item_pos", data_dir).to_pylist():
        items_by_file[row["file_seq"]].append(row["raw_item"])
    files = run_sql(
        f"WITH {FILES_CTE} SELECT * FROM files ORDER BY file_seq", data_dir
    ).to_pylist()
    rows, report, mtimes = [], [], []
    for file in files:
        status = _get_skip_reason(file, mtimes, max_age_days)
        text_method, texts = (
            (None, [])
            if status
            else (file["text_method"], items_by_file[file["file_seq"]])
        )
        vectors = [embed(text) for text in texts]
        status = status or _get_file_outcome(text_method, vectors)
        resolutions = (
            catalog.resolve(map(rule_name, texts), vectors) if status == "ok" else []
        )
        for text, resolution in sorted(
            zip(texts, resolutions), key=lambda pair: pair[1][1] == "LLM"
        ):
            rows.append(
                (
                    first_id + len(rows),
                    file["file_name"],
                    file["arrival_time"],
                    text,
                    *resolution,
                )
            )
        n_new = sum(method == "LLM" for _, method, _ in resolutions)
        counts = (len(texts), len(resolutions) - n_new, n_new, catalog.size)
        report.append(
            (file["file_seq"], file["file_path"], status, text_method, *counts)
        )
    return rows, report


def ingest_incrementally(data_dir, max_age_days=None):
    """Run `ingest` on top of existing tables. Return the rows without entry IDs, the report and the catalog."""
    first_id = (
        max(
            (row["id"] for row in read_stored_rows(data_dir, "invoice_items")),
            default=0,
        )
        + 1
    )
    catalog = BruteForceCatalog.of(data_dir)
    rows, report = ingest(
        data_dir, catalog, load_recorded_vectors(data_dir).get, first_id, max_age_days
    )
    return [row[:-1] for row in rows], report, catalog


def _get_skip_reason(file, mtimes, max_age_days):
    if not file["is_first"]:
        return "repeat"
    mtimes.append(file["modification_time"])
    if max_age_days is not None and max(mtimes) - mtimes[-1] > timedelta(
        days=max_age_days
    ):
        return "too_old"
    return None if file["extension"] in ("pdf", "jpg", "jpeg", "png") else "unmonitored"


def _get_file_outcome(text_method, vectors):
    if text_method == "failed":
        return "no_text"
    if not vectors:
        return "no_items"
    return "embedding_failed" if any(vector is None for vector in vectors) else "ok"
