"""Allow or block URLs by host and path rules, looked up in a memory-mapped array of sorted digests.

All Python workers on a machine share one memory map of the index, so even millions of rules use no heap memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tidecast.functions.sql import aggregate_by
from tidecast.llm.batches import apply_text_udf
from tidecast.llm.columns import ascii_lower, expand_struct
from tidecast.llm.mapped import MappedArrays, build_per_group

ALLOW, BLOCK = "allow", "block"
SHARD_BYTES = 1 << 27

_SPARK_HASH_SEED = 42
_HOST_PATH_PATTERN = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_VERDICT_SCHEMA = {
    "host": "string",
    "path": "string",
    "rule": "string",
    "verdict": "string",
}


def find_keys(
    entries: pa.RecordBatch, keys: pa.StringArray, digest_bits: int
) -> np.ndarray:
    """Return each key's row index in the digest-sorted entries, or -1. String comparison resolves hash collisions."""
    encoded_keys = keys.dictionary_encode()
    key_bytes = encoded_keys.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.array(
        [xxhash.xxh64_intdigest(key, _SPARK_HASH_SEED) for key in key_bytes], np.uint64
    )
    key_digests = hashes.view(np.int64) >> 64 - digest_bits
    entry_digests = entries["digest"].to_numpy()
    cursors = np.searchsorted(entry_digests, key_digests)
    ends = np.searchsorted(entry_digests, key_digests, "right")
    rows = np.full(len(key_digests), -1)
    while (pending := np.flatnonzero((rows < 0) & (cursors < ends))).size:
        is_match = np.asarray(
            pc.equal(
                entries["key"].take(cursors[pending]),
                encoded_keys.dictionary.take(pending),
            )
        )
        rows[pending[is_match]] = cursors[pending[is_match]]
        cursors[pending] += 1
    return rows[encoded_keys.indices.to_numpy()]


def _write_index_shards(
    rules_df: DataFrame, n_shards: int, digest_bits: int
) -> tuple[str, ...]:
    """Write one Arrow file per shard, sorted by digest, with an entry for each rule and each host that has rules.

    A host's entry lists the lengths of its rules' paths, so only those prefixes of a URL's path are looked up.
    """

    def build_shard(entries: pa.Table) -> pa.RecordBatch:
        return (
            entries.sort_by([("digest", "ascending"), ("key", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )

    keyed_df = rules_df.selectExpr(
        f"pmod(hash(host, path), {n_shards}) AS shard",
        "stack(2, host || path, verdict, NULL, host, NULL, length(path)) AS (key, verdict, size)",
    )
    agg_exprs = {
        "digest": f"shiftright(xxhash64(key), {64 - digest_bits})",
        "blocks": f"bool_or(verdict = '{BLOCK}')",
        "path_lengths": "collect_set(size)",
    }
    files = build_per_group(
        aggregate_by(keyed_df, ["shard", "key"], agg_exprs),
        "shard",
        n_shards,
        build_shard,
    )
    return tuple(file.file_name for file in files.values())


@dataclass(frozen=True)
class UrlIndex:
    """A sharded rule index whose files Spark distributes to every executor, including replacements for lost ones."""

    file_names: tuple[str, ...]
    digest_bits: int
    max_labels: int

    @classmethod
    def build(
        cls, rules_df: DataFrame, shard_bytes: int = SHARD_BYTES, digest_bits: int = 64
    ) -> UrlIndex:
        """Index a table of ``host``, ``path`` and ``verdict`` of any size, using one task per roughly ``shard_bytes``.

        A null path is treated as empty and matches every URL of the host. Rules are ignored if they have no host, a
        verdict other than ``allow`` or ``block``, or a non-empty path that does not start with ``/``. If duplicate
        rules conflict, ``block`` takes precedence.
        """
        valid_df = rules_df.selectExpr(
            f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
        ).filter(
            f"host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/') AND verdict IN {(ALLOW, BLOCK)}"
        )
        n_bytes, max_labels = valid_df.selectExpr(
            "coalesce(sum(2 * octet_length(host) + octet_length(path) + 40), 0)",
            r"coalesce(max(size(split(host, '\\.'))), 0)",
        ).first()
        return cls(
            _write_index_shards(
                valid_df, max(math.ceil(n_bytes / shard_bytes), 1), digest_bits
            ),
            digest_bits,
            max_labels,
        )

    def judge(self, urls: pa.StringArray, default: str) -> dict:
        parts = pc.extract_regex(urls, _HOST_PATH_PATTERN).fill_null(
            {"host": "", "path": ""}
        )
        hosts = pc.ascii_lower(parts.field("host"))
        paths = parts.field("path")
        rules = np.full(len(urls), None, object)
        verdicts = np.full(len(urls), default, object)
        best_priorities = np.zeros(len(urls), np.int64)
        for n_labels in range(1, self.max_labels + 1):
            suffix_pattern = rf"(?:^|\.)(?P<domain>[^.]*(?:\.[^.]*){{{n_labels - 1}}})$"
            domains = pc.struct_field(
                pc.extract_regex(hosts, suffix_pattern), "domain"
            ).fill_null("")
            for file_name in self.file_names:
                url_indices, matches = self._fitting_rules(
                    MappedArrays(file_name).batch(), domains, paths
                )
                priorities = (
                    pc.utf8_length(matches["key"]).to_numpy().astype(np.int64)
                    * self.max_labels
                    + n_labels
                )
                np.maximum.at(best_priorities, url_indices, priorities)
                is_best = priorities == best_priorities[url_indices]
                rules[url_indices[is_best]] = np.asarray(matches["key"].filter(is_best))
                verdicts[url_indices[is_best]] = np.asarray(
                    pc.if_else(matches["blocks"].filter(is_best), BLOCK, ALLOW)
                )
        return {"host": hosts, "path": paths, "rule": rules, "verdict": verdicts}

    def _fitting_rules(
        self, entries: pa.RecordBatch, domains: pa.StringArray, paths: pa.StringArray
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the URL index and the rule for every match on exact domain and path prefix."""
        host_rows = find_keys(entries, domains, self.digest_bits)
        lengths = entries["path_lengths"].take(pa.array(host_rows, mask=host_rows < 0))
        url_indices = lengths.value_parent_indices().to_numpy()
        prefixes = [
            path[:size]
            for path, size in zip(
                paths.take(url_indices).to_pylist(), lengths.flatten().to_pylist()
            )
        ]
        keys = pc.binary_join_element_wise(
            domains.take(url_indices), pa.array(prefixes, pa.string()), ""
        )

        rows = find_keys(entries, keys, self.digest_bits)
        candidates = entries.select(["key", "blocks"]).take(
            pa.array(rows, mask=rows < 0)
        )
        is_rule = candidates["blocks"].is_valid()
        return url_indices[np.asarray(is_rule)], candidates.filter(is_rule)


def filter_urls(
    pages_df: DataFrame, index: UrlIndex, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues up
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's. The longest rule takes precedence, with ties broken by the longer host. If no
    rule matches, the verdict is ``default``. Long URLs are not truncated, duplicate rows are preserved, existing
    columns with these names are overwritten, and empty input gives empty output.
    """
    return expand_struct(
        pages_df,
        apply_text_udf(
            lambda urls: index.judge(urls, default), _VERDICT_SCHEMA, url_col
        ),
    )
