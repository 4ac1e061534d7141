"""Picking out documents by id where they lie, so that their texts need no shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import temp_column_name
from screenforge.storage.scratch import materialize

BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter of document ids, each with a small integer tag, made of SQL functions.

    It has at most ``n_words`` rows of 64 bits whatever it holds, which bounds its broadcast. It never
    misses a member. As it fills up it lets more other documents through, so an exact step must follow.
    """

    words: DataFrame
    n_words: int
    bits_column: str

    @classmethod
    def of(
        cls,
        members: DataFrame,
        tag: Column | int = 0,
        n_words: int = BLOOM_FILTER_WORDS,
    ) -> "Sieve":
        """The sieve of the ``doc_id`` values of ``members``; null is an id like any other."""
        bits_column = temp_column_name("bits")
        words = members.groupBy(_word_index(n_words).alias(temp_column_name("word")))
        words = words.agg(F.bit_or(_bit_mask(tag)).alias(bits_column))
        return cls(materialize(words, "sieve"), n_words, bits_column)

    def attach(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the column ``bits_column``, which ``may_hold`` reads."""
        word_column = self.words.columns[0]
        matches = _word_index(self.n_words) == F.col(word_column)
        return docs.join(F.broadcast(self.words), matches, "left").drop(word_column)

    def may_hold(self, tag: int = 0) -> Column:
        return (
            F.coalesce(F.col(self.bits_column), F.lit(0)).bitwiseAND(_bit_mask(tag))
            != 0
        )

    def split(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The documents that may be members, and those that are certainly not."""
        attached = self.attach(docs)
        return (
            attached.filter(self.may_hold()).drop(self.bits_column),
            attached.filter(~self.may_hold()).drop(self.bits_column),
        )


def _word_index(n_words: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_words))


def _bit_mask(tag: Column | int) -> Column:
    place = F.pmod(F.xxhash64("doc_id", F.lit(tag).cast("int")), F.lit(64))
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))
