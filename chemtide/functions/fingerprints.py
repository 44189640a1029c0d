"""Column functions for binary fingerprints.

A fingerprint travels in three forms:

- ``array<float>`` of 0.0/1.0 values, as stored in the catalog (``ecfp``);
- a text of ``0``/``1`` characters, element 0 leftmost, as relayed by the search tool;
- ``array<bigint>`` of 64-bit words, bit 0 being the most significant bit of
  word 0, used for popcount arithmetic (``bit_count`` of XOR and AND).

All functions but ``vector_words`` are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BITS = 1024


def bitstring_is_valid(col: Column, n_bits: int = N_BITS) -> Column:
    """True when the text is exactly ``n_bits`` characters of ``0``/``1``; false for null.

    ``\\A`` and ``\\z`` anchor the whole text, so a trailing newline fails.
    """
    return F.coalesce(col.rlike(r"\A[01]{%d}\z" % n_bits), F.lit(False))


def bitstring_error(col: Column, n_bits: int = N_BITS) -> Column:
    """The search tool's error text for an invalid bitstring, else null.

    The length is reported in characters (0 for null), even when the length is
    right and a character is at fault.
    """
    n_chars = F.coalesce(F.char_length(col), F.lit(0))
    return F.when(
        ~bitstring_is_valid(col, n_bits),
        F.format_string(f"Invalid bitstring: expected {n_bits} chars of 0/1, got %d chars", n_chars),
    )


def bitstring_to_vector(col: Column) -> Column:
    """``'0101'`` -> ``[0.0, 1.0, 0.0, 1.0]`` as ``array<float>``."""
    return F.transform(F.split(col, ""), lambda c: F.when(c == "1", F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def vector_to_bitstring(col: Column) -> Column:
    """``[0.0, 1.0]`` -> ``'01'``; null stays null."""
    return F.array_join(F.transform(col, lambda x: F.when(x == 1.0, "1").otherwise("0")), "")


def vector_is_usable(col: Column, n_bits: int = N_BITS) -> Column:
    """Non-null, exactly ``n_bits`` long, and every element 0.0 or 1.0."""
    return F.coalesce(
        col.isNotNull() & (F.size(col) == n_bits)
        & F.forall(col, lambda x: (x == 0.0) | (x == 1.0)),
        F.lit(False))


def vector_length(col: Column) -> Column:
    """Number of elements, null for a null array."""
    return F.when(col.isNotNull(), F.size(col)).cast("int")


def vector_set_bits(col: Column) -> Column:
    """Number of elements equal to 1.0; 0 for a null array."""
    return F.coalesce(F.size(F.filter(col, lambda x: x == 1.0)), F.lit(0)).cast("int")


def bitstring_to_words(col: Column, n_bits: int = N_BITS) -> Column:
    """Pack a valid ``0``/``1`` text into ``n_bits / 64`` signed 64-bit words.

    ``conv(..., 2, -10)`` reads the 64 characters as a two's-complement number,
    so a set top bit gives a negative word instead of an overflow. The words
    are written out one by one (no lambda), so the expression is code-generated.
    """
    if n_bits % 64:
        raise ValueError("n_bits must be a multiple of 64")
    return F.array(*[F.conv(F.substring(col, w * 64 + 1, 64), 2, -10).cast("bigint")
                     for w in range(n_bits // 64)])


def with_words(df: DataFrame, source: str, out: str = "words", n_bits: int = N_BITS,
               is_bitstring: bool = False) -> DataFrame:
    """Add packed words of a fingerprint column (``array<float>`` or ``0``/``1`` text).

    The text form is materialised in its own projection first, so it is built
    once per row rather than once per word.
    """
    bits = F.col(source) if is_bitstring else vector_to_bitstring(F.col(source))
    tmp = f"_{out}_bits"
    return (df.withColumn(tmp, bits)
            .withColumn(out, bitstring_to_words(F.col(tmp), n_bits))
            .drop(tmp))


def vector_words(col: Column, n_bits: int = N_BITS) -> Column:
    """The packed words of an ``array<float>`` fingerprint, null where ``vector_is_usable`` is false.

    A whole batch is packed at once, which takes a small part of the time that one expression per element does.
    """
    if n_bits % 64:
        raise ValueError("n_bits must be a multiple of 64")

    def pack(vectors: pa.Array) -> pa.Array:
        usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), n_bits), False).to_numpy(zero_copy_only=False)
        values = vectors.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).reshape(-1, n_bits)
        ones = values == 1.0
        binary = (ones | (values == 0.0)).all(axis=1)
        usable[usable] = binary
        words = np.packbits(ones[binary], axis=1).view(">i8").astype(np.int64)
        ends = np.cumsum(np.r_[0, usable * words.shape[1]]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(words.ravel()), mask=pa.array(~usable))

    return F.arrow_udf(pack, "array<bigint>")(col)


def _unrolled_sum(terms: list[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def words_popcount(col: Column, n_words: int = N_BITS // 64) -> Column:
    """Number of set bits of a word array, as an unrolled sum."""
    return _unrolled_sum([F.bit_count(F.element_at(col, i + 1)) for i in range(n_words)])


def words_xor_count(a: Column, b: Column, n_words: int = N_BITS // 64) -> Column:
    """Hamming distance of two word arrays."""
    return _unrolled_sum([F.bit_count(F.element_at(a, i + 1).bitwiseXOR(F.element_at(b, i + 1)))
                          for i in range(n_words)])


def words_and_count(a: Column, b: Column, n_words: int = N_BITS // 64) -> Column:
    """Number of bits set in both word arrays."""
    return _unrolled_sum([F.bit_count(F.element_at(a, i + 1).bitwiseAND(F.element_at(b, i + 1)))
                          for i in range(n_words)])


def hamming_to_literal(words: Column, probe_words: list[int]) -> Column:
    """Hamming distance to one fixed fingerprint, written as an unrolled sum.

    Unrolling the word loop keeps the expression free of lambdas, so the scan,
    the distance and the partial top-k all run in one generated code stage.
    """
    total = None
    for i, w in enumerate(probe_words):
        term = F.bit_count(F.element_at(words, i + 1).bitwiseXOR(F.lit(w).cast("bigint")))
        total = term if total is None else total + term
    return total.cast("int")


def bitstring_is_valid_py(bits: str | None, n_bits: int = N_BITS) -> bool:
    """Python helper: the same rule as ``bitstring_is_valid`` for one text."""
    return bits is not None and len(bits) == n_bits and set(bits) <= {"0", "1"}


def words_from_bits(bits: str) -> list[int]:
    """Python helper: the signed 64-bit words of a ``0``/``1`` text."""
    out = []
    for i in range(0, len(bits), 64):
        v = int(bits[i:i + 64], 2)
        out.append(v - (1 << 64) if v >= 1 << 63 else v)
    return out
