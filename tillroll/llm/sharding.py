"""Sharding by fixed virtual slots with a versioned slot-to-shard map.

Every record hashes into one of a few thousand slots, for good. Only the map
from slots to shards changes: a rebalance moves as few slots as it needs and
stores the result as the next version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import cut_lineage
from tillroll.sources.tables import read_if_written

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of each virtual slot, and the version of that assignment."""

    version: int
    shards: tuple[int, ...]

    @classmethod
    def initial(cls, n_shards: int, n_slots: int = VIRTUAL_SLOTS) -> SlotMap:
        return cls(1, tuple(slot % n_shards for slot in range(n_slots)))

    def rebalanced(self, slot_bytes: dict[int, int], n_shards: int) -> SlotMap:
        """The next version, in which all shards hold nearly the same bytes.

        Again and again the fullest shard gives the emptiest one the slot that
        comes closest to half their difference, until no move narrows it.
        """
        members: list[dict[int, int]] = [{} for _ in range(n_shards)]
        for slot, shard in enumerate(self.shards):
            members[shard % n_shards][slot] = slot_bytes.get(slot, 0)
        totals = [sum(m.values()) for m in members]
        while True:
            full, empty = totals.index(max(totals)), totals.index(min(totals))
            gap = totals[full] - totals[empty]
            movable = [(abs(gap - 2 * size), slot) for slot, size in members[full].items() if 0 < size < gap]
            if not movable:
                break
            slot = min(movable)[1]
            size = members[empty][slot] = members[full].pop(slot)
            totals[full] -= size
            totals[empty] += size
        shard_of = {slot: shard for shard, m in enumerate(members) for slot in m}
        return SlotMap(self.version + 1, tuple(shard_of[slot] for slot in range(len(self.shards))))


def write_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Append one version of the map to the table at ``path``."""
    rows = [(slot_map.version, slot, shard) for slot, shard in enumerate(slot_map.shards)]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A stored version of the map; the newest unless ``version`` is given."""
    table = spark.read.parquet(path)
    version = table.agg(F.max("version")).first()[0] if version is None else version
    rows = table.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return SlotMap(version, tuple(r["shard"] for r in rows))


def virtual_slot(key: Column, n_slots: int = VIRTUAL_SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def shard_by_bytes(docs: DataFrame, n_shards: int = 8, n_slots: int = VIRTUAL_SLOTS,
                   map_path: str | None = None) -> DataFrame:
    """Put every document into a shard so that shards hold nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law``, ``shard``, ``slot`` (the row's place in its shard, without gaps),
    ``grown_shard`` (null: sizes decide, not keys), ``virtual_slot`` and
    ``map_version``. A null text has no bytes and the checksum of no bytes;
    rows with a null or repeated ``doc_id`` are placed like any other.

    With ``map_path`` the newest slot map stored there is the one rebalanced, so
    that documents stay where they are unless balance asks for a move, and the
    new version is stored.

    Bytes and rows per slot are summed first, so the driver sees ``n_slots``
    sums, whatever the table's size.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = cut_lineage(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                      F.crc32(text).alias("text_crc32"),
                                      virtual_slot(F.col("doc_id"), n_slots).alias("virtual_slot")))
    sums = {r["virtual_slot"]: r for r in records.groupBy("virtual_slot")
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    spark = docs.sparkSession
    stored = map_path and read_if_written(spark, map_path) is not None
    before = read_slot_map(spark, map_path) if stored else SlotMap.initial(n_shards, n_slots)
    slot_map = before.rebalanced({slot: r["bytes"] for slot, r in sums.items()}, n_shards)
    if stored and slot_map.shards == before.shards:
        slot_map = before
    elif map_path:
        write_slot_map(spark, slot_map, map_path)

    rows_before, placed = [0] * n_shards, []
    for slot, shard in enumerate(slot_map.shards):
        placed.append((slot, shard, rows_before[shard]))
        rows_before[shard] += sums[slot]["rows"] if slot in sums else 0
    slots = F.broadcast(spark.createDataFrame(placed, "virtual_slot int, shard int, rows_before long"))
    return (records
            .selectExpr("*", "row_number() over (partition by virtual_slot order by doc_id, text_crc32) - 1 as place")
            .join(slots, "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("rows_before") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot", F.lit(slot_map.version).alias("map_version")))
