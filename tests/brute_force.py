"""Simple pure-Python reference implementations used to verify the Spark results."""

import contextlib
import gzip
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import regex


def terms(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(r"\p{L}+", text or "")]


def count_doc_frequencies(texts: Iterable[str | None]) -> Counter:
    return Counter(term for text in texts for term in set(terms(text)))


def host(url: str) -> str:
    without_scheme = re.sub(r"^[^:/?#]+:", "", url).removeprefix("/").removeprefix("/")
    return re.split(r"[/?#]", without_scheme)[0]


def filter_complete_clicks(clicks: Iterable) -> list:
    return [
        click for click in clicks if click.query is not None and click.url is not None
    ]


def click_counts(clicks: Iterable) -> Counter:
    return Counter(
        (host(click.url), click.query) for click in filter_complete_clicks(clicks)
    )


def links(clicks: Iterable, min_clicks: int = 1) -> dict[tuple[str, str], int]:
    return {
        pair: n
        for pair, n in click_counts(clicks).items()
        if all(pair) and n >= min_clicks
    }


def nest_counts(counts: dict[tuple, int]) -> dict[str, dict[str, int]]:
    groups = defaultdict(dict)
    for (outer_key, inner_key), count in counts.items():
        groups[outer_key][inner_key] = count
    return groups


def top_entry(scores: dict[str, float]) -> tuple[str, float]:
    return min(scores.items(), key=lambda entry: (-entry[1], entry[0].encode()))


def legacy_top_entry(counts: dict[str, int]) -> tuple[str, int]:
    all_but_last = sorted(counts, key=str.encode)[:-1]
    return top_entry(
        {"": 0} | {query: counts[query] - bool(query) for query in all_but_last}
    )


def decode(payload: bytes) -> tuple[str, str | None]:
    try:
        return zlib.decompress(payload).decode(errors="replace"), None
    except zlib.error as error:
        if "truncated" not in str(error):
            return "", "corrupt"
    return (
        zlib.decompressobj().decompress(payload).decode(errors="replace"),
        "incomplete",
    )


def record_lengths(index: bytes) -> tuple[int, ...]:
    return struct.unpack_from(f"<{len(index) // 4}I", index)


def archive_records(data: bytes, index: bytes) -> list[tuple[str, str | None]]:
    records = []
    for length in record_lengths(index):
        payload, data = data[:length], data[length:]
        records.append(
            decode(payload) if len(payload) == length else ("", "short_read")
        )
    return records


def log_lines(path: str, content: bytes) -> list[str]:
    raw = gzip.decompress(content) if path.endswith(".gz") else content
    lines = raw.removeprefix(b"\xef\xbb\xbf").splitlines()
    return [line.decode(errors="replace") for line in lines]


def parse_click_fields(line: str) -> tuple[str, str] | None:
    return tuple(line.split("\t")[:2]) if re.search(r"\t[^\t]", line) else None


def track_best_queries(daily_pairs: dict) -> list[tuple]:
    """Accumulate daily (host, query) pairs and return ``(host, query, clicks, leader_since)``."""
    totals, leaders = Counter(), {}
    for day in sorted(daily_pairs):
        totals.update(daily_pairs[day])
        for hostname, counts in nest_counts(totals).items():
            query, clicks = top_entry(counts)
            previous = leaders.get(hostname)
            leaders[hostname] = (
                query,
                clicks,
                previous[2] if previous and previous[0] == query else day,
            )
    return [(hostname, *leader) for hostname, leader in leaders.items()]


def apply_fetches(docs: Iterable, fetches: Iterable) -> dict[int, tuple]:
    """Apply all fetches and map each ``doc_id`` to ``(url, fetched_at, text, fetch_id)``."""
    versions = [
        ((d.fetched_at, 0, 0), d.doc_id, (d.url, d.fetched_at, d.text, None))
        for d in docs
    ]
    for f in fetches:
        text, error = (None, "missing") if f.payload is None else decode(f.payload)
        if f.gone or not error:
            row = None if f.gone else (f.url, f.fetched_at, text, f.fetch_id)
            versions.append(((f.fetched_at, 1, f.fetch_id), f.doc_id, row))
    latest = {
        doc_id: row
        for _, doc_id, row in sorted(versions, key=lambda version: version[0])
    }
    return {doc_id: row for doc_id, row in latest.items() if row}


def repaired_index(data: bytes, index: bytes) -> list[tuple]:
    """Repair the index with a byte-by-byte scan of the unindexed data.

    Return ``(record_no, byte_offset, n_bytes, origin)`` for each entry.
    """
    entries, offset = [], 0
    for index_offset in range(0, len(index) - 3, 4):
        length = int.from_bytes(index[index_offset : index_offset + 4], "little")
        if offset + length > len(data):
            break
        entries.append([offset, length, "indexed"])
        offset += length
    while offset < len(data):
        stream = zlib.decompressobj()
        with contextlib.suppress(zlib.error):
            stream.decompress(memoryview(data)[offset:])
        length = len(data) - offset - len(stream.unused_data) if stream.eof else 1
        if not stream.eof and entries and entries[-1][2] == "filler":
            entries[-1][1] += 1
        else:
            entries.append([offset, length, "recovered" if stream.eof else "filler"])
        offset += length
    return [(record_no, *entry) for record_no, entry in enumerate(entries)]


def repaired_indexes(files: dict[str, bytes]) -> list[tuple]:
    """Return the ``repaired_index`` rows of every data file, prefixed with the file path."""
    return [
        (path, *entry)
        for path, data in files.items()
        if not path.endswith(".idx")
        for entry in repaired_index(data, files.get(f"{path}.idx", b""))
    ]
