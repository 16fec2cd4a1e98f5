"""Training text from logged conversations, without the snapshots that grew into longer ones.

A chat service may log a conversation again after every turn. Each log is then a
prefix of the next, and only the longest should be rendered. A rolling hash over
the turns names every prefix. A conversation goes when its whole hash is the hash
of a shorter part of another; of equal conversations the smallest id stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.blocks import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per prefix of each conversation; the whole one is marked."""
    for batch in batches:
        ids, digests, whole = [], [], []
        for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
            rolling = hashlib.blake2b(digest_size=16)
            roles, texts = turns.values.field("role").to_pylist(), turns.values.field("text").to_pylist()
            for role, text in zip(roles, texts):
                for part in (role, text):
                    data = (part or "").encode()
                    rolling.update(b"%d %d " % (part is None, len(data)) + data)
                digests.append(rolling.digest())
            ids += [conv] * len(roles)
            whole += [False] * (len(roles) - 1) + [True]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(whole, pa.bool_())],
                                         ["conv_id", "digest", "whole"])


def gathered(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order; repeated log rows count once."""
    turns = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return (conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null")
            .groupBy("conv_id").agg(turns.alias("turns")))


def rendered(turn: Column) -> Column:
    """A turn between its marks. Marks inside the text are broken up, so that it can't end a turn."""
    text = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), text, F.lit(f"{TURN_END}\n"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of each conversation that no other one continues.

    Turns stand in order of ``turn``; those with equal numbers in order of role and
    text, null first. A null role is written as ``user``, a null text as empty. Rows
    without ``conv_id`` are left out. Conversations are compared whole and exactly.
    """
    whole = gathered(conversations)
    prefixes = whole.mapInArrow(prefix_hashes, "conv_id long, digest binary, whole boolean")
    # Counts by hash fold a first turn that very many conversations share into one row.
    kept = (prefixes.groupBy("digest").agg(F.min(F.when(F.col("whole"), F.col("conv_id"))).alias("conv_id"),
                                           F.bool_or(~F.col("whole")).alias("continued"))
            .where("conv_id is not null and not continued").select("conv_id"))
    return (whole.join(kept, "conv_id", "left_semi")
            .select("conv_id", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", rendered), "").alias("text")))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The rendered conversations of the folder."""
    return render_conversations(read_table(spark, folder, "conversations"))
