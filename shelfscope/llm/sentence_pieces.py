"""SentencePiece encoding and decoding, with long documents distributed across tasks.

A long document is split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer
matrix of the best scores between the pieces that may span its two boundaries. A max-plus scan over
these small matrices selects the piece at each boundary, and the chunks are then encoded
independently. Single-chunk documents need no scan and are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
)

from shelfscope.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    counts_to_offsets,
    split_batches,
    iter_text_slices,
)
from shelfscope.llm.frames import repartition_if_small, text_or_empty
from shelfscope.llm.piece_lattice import Lattice, compute_exit_states
from shelfscope.llm.piece_model import SPACE, PieceModel, piece_surfaces
from shelfscope.llm.word_cache import ID, CachingEncoder
from shelfscope.llm.worker_state import cache_per_worker

Batches = Iterator[pa.RecordBatch]

CHUNK_CHARS = 2**14
_LATTICE_BYTES = 2**15
_DECODE_BATCH_SIZE = 128
_DOC_SCHEMA = "doc struct<doc_id:long,text_sha256:string>"
_IDS_TYPE = "array<int>"
_WHOLE_WORDS = re.compile(f"(?<=[^{SPACE}]){SPACE}.*[^{SPACE}](?={SPACE})", re.DOTALL)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``text_sha256``, ``ids`` and ``n_chunks``.

    For a BPE model the ids match the ``sentencepiece`` library; for a unigram model they form a
    path with the same score. Null or empty text yields no ids. Null document ids and duplicate rows
    are preserved. ``with_decoded`` adds the output of ``decode_pieces`` as a ``decoded`` column,
    without a second Python worker.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, _Codec, Path(model_path).read_bytes()
    )
    text = text_or_empty()
    doc_id = col("doc_id").cast("long")
    digest = sha2(text, 256)
    doc_key = struct(doc_id.alias("doc_id"), digest.alias("text_sha256"))
    texts = repartition_if_small(docs).select(doc_key.alias("doc"), text.alias("text"))
    is_long = length("text") > chunk_chars

    def encode_short_docs(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            ids = get_codec().encode(
                list(map(get_codec().model.normalize, batch["text"].to_pylist()))
            )
            decoded = (
                get_codec().decode(ids)
                if with_decoded
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.record_batch({"doc": batch["doc"], "ids": ids, "decoded": decoded})

    short_docs = texts.filter(~is_long).mapInArrow(
        encode_short_docs, f"{_DOC_SCHEMA}, ids {_IDS_TYPE}, decoded string"
    )
    long_docs = _encode_in_chunks(texts.filter(is_long), get_codec, chunk_chars)
    encoded = short_docs.withColumn("n_chunks", lit(1)).unionByName(
        long_docs.withColumn("decoded", _decode_ids(get_codec, "ids"))
    )
    return encoded.select(
        "doc.*", "ids", "n_chunks", *(["decoded"] if with_decoded else [])
    )


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to the original text as normalised by the model.

    A null array decodes to an empty string, and control ids are dropped. Null or out-of-range ids
    decode as the unknown piece, and byte pieces that form invalid UTF-8 as U+FFFD. A literal U+2581
    decodes to a space.
    """
    return _decode_ids(
        cache_per_worker(spark, _Codec, Path(model_path).read_bytes()), ids
    )


def _decode_ids(get_codec: Callable[[], _Codec], ids: Column | str) -> Column:
    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [get_codec().decode(id_lists.slice(i, _DECODE_BATCH_SIZE)) for i in starts]
        )

    return arrow_udf(decode, "string")(ids)


def _encode_in_chunks(
    texts: DataFrame, get_codec: Callable[[], _Codec], chunk_chars: int
) -> DataFrame:
    def split_into_chunks(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            for doc_key, text in zip(
                batch["doc"], batch["text"].to_pylist(), strict=True
            ):
                chunks = get_codec().chunks(text, chunk_chars)
                yield pa.record_batch(
                    {"doc": pa.repeat(doc_key, len(chunks["text"])), **chunks}
                )

    def compute_transfer_matrices(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            matrices, overhangs = zip(*get_codec().transfers(batch), strict=True)
            columns = {
                "scores": [m.ravel() for m in matrices],
                "overhangs": list(overhangs),
            }
            yield pa.record_batch(
                {"doc": batch["doc"], "chunk": batch["chunk"], **columns}
            )

    def encode_chunks(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            chunk_texts = [
                row["text"][row["entry"] : row["exit"]] for row in batch.to_pylist()
            ]
            ids = get_codec().encode(chunk_texts)
            yield batch.select(["doc", "chunk", "copies"]).append_column("ids", ids)

    chunk_keys = ["doc", "chunk"]
    raw_chunks = texts.mapInArrow(
        split_into_chunks,
        f"{_DOC_SCHEMA}, chunk long, entry long, exit long, text string",
    )
    chunks = (
        raw_chunks.repartition(*chunk_keys)
        .groupBy(raw_chunks.columns)
        .agg(count("*").alias("copies"))
    )
    transfers = chunks.mapInArrow(
        compute_transfer_matrices,
        f"{_DOC_SCHEMA}, chunk long, scores array<double>, overhangs array<long>",
    )
    chains = transfers.groupBy("doc").agg(
        _collect_in_chunk_order("scores", "overhangs").alias("chain")
    )
    boundaries = chains.mapInArrow(
        _scan_chunk_boundaries,
        f"{_DOC_SCHEMA}, chunk long, skipped long, overhang long",
    )
    aligned_chunks = chunks.join(boundaries, chunk_keys, "left").withColumns(
        {"entry": col("entry") + col("skipped"), "exit": col("exit") + col("overhang")}
    )
    encoded_chunks = aligned_chunks.mapInArrow(
        encode_chunks, f"{_DOC_SCHEMA}, chunk long, copies long, ids {_IDS_TYPE}"
    )
    encoded_docs = encoded_chunks.groupBy("doc", "copies").agg(
        flatten(_collect_in_chunk_order("ids")["ids"]).alias("ids"),
        count("*").cast("int").alias("n_chunks"),
    )
    return encoded_docs.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _collect_in_chunk_order(*columns: str) -> Column:
    return sort_array(collect_list(struct("chunk", *columns)))


def _scan_chunk_boundaries(batches: Batches) -> Batches:
    """Yield how far the best path's pieces extend past each chunk's entry and exit boundaries."""
    for batch in batches:
        row_indices = []
        chunk_indices = []
        entry_overhangs = []
        exit_overhangs = []
        for row, chain in enumerate(batch["chain"]):
            chunks = chain.as_py()
            matrices = [
                np.reshape(chunk["scores"], (-1, len(chunk["overhangs"])))
                for chunk in chunks
            ]
            states = compute_exit_states(matrices)
            overhangs = [
                chunk["overhangs"][state]
                for chunk, state in zip(chunks, states, strict=True)
            ]
            row_indices += [row] * len(chunks)
            chunk_indices += range(len(chunks))
            entry_overhangs += [0, *overhangs[:-1]]
            exit_overhangs += overhangs
        columns = {
            "chunk": chunk_indices,
            "skipped": entry_overhangs,
            "overhang": exit_overhangs,
        }
        yield pa.record_batch({"doc": batch["doc"].take(row_indices), **columns})


class _Codec(CachingEncoder):
    """SentencePiece codec that splits text into words at boundaries no piece can span.

    Every path passes through these boundaries, so the words can be encoded independently.
    """

    def __init__(self, model_proto: bytes) -> None:
        super().__init__()
        self.model = PieceModel(model_proto)
        self._surfaces = piece_surfaces(model_proto)

    def encode(self, normalized_texts: list[str]) -> pa.ListArray:
        data, offsets = to_byte_buffers(pa.array(normalized_texts, pa.string()))
        ids, id_offsets = self._encode_by_words(
            data, offsets, self.model.forced_cuts(data)
        )
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids.astype(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        surface_indices = 2 * np.minimum(ids, len(self._surfaces) // 2 - 1)
        id_offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        non_empty = np.flatnonzero(
            np.diff(to_byte_buffers(self._surfaces)[1]).astype(bool)[surface_indices]
        )
        first_non_empty = np.searchsorted(non_empty, id_offsets)
        surface_indices[
            non_empty[first_non_empty[first_non_empty < len(non_empty)]]
        ] |= 1
        data, offsets = to_byte_buffers(self._surfaces.take(surface_indices))
        texts = from_byte_buffers(data, offsets[id_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def chunks(self, text: str, chunk_chars: int) -> dict[str, pa.Array]:
        """Normalise and chunk ``text``, with a margin of the longest piece length on each side.

        ``entry`` and ``exit`` delimit each chunk's text without its margins.
        """
        normalized = self.model.normalize(text)
        margin = self.model.longest
        starts = np.arange(0, max(1, len(normalized)), max(chunk_chars, margin))
        padded_starts = np.maximum(starts - margin, 0)
        ends = np.append(starts[1:], len(normalized))
        chunk_texts = [
            normalized[start : end + margin]
            for start, end in zip(padded_starts, ends, strict=True)
        ]
        bounds = {"entry": starts - padded_starts, "exit": ends - padded_starts}
        return {"chunk": np.arange(len(starts)), **bounds, "text": chunk_texts}

    def transfers(
        self, chunks: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's transfer matrix and exit overhangs.

        If no piece spans words, interior words add the same score to every path and are skipped.
        """
        texts = chunks["text"].to_pylist()
        entries = chunks["entry"].to_numpy()
        exits = np.maximum(chunks["exit"].to_numpy(), 1)
        for row, text in enumerate(texts):
            match = _WHOLE_WORDS.search(text, entries[row], exits[row])
            match = match if self.model.splits_at_words else None
            texts[row] = (
                text[: match.start()] + text[match.end() :] if match else text or SPACE
            )
            exits[row] -= len(match[0]) if match else 0
        for rows in iter_text_slices(pa.array(texts), _LATTICE_BYTES):
            lattice = Lattice(self.model, texts[rows])
            yield from lattice.transfer_matrices(entries[rows], exits[rows])

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        encoded = [pa.array([], pa.binary())]
        for rows in iter_text_slices(words, _LATTICE_BYTES):
            lattice = Lattice(self.model, words[rows].to_numpy(zero_copy_only=False))
            ids, offsets = lattice.best_paths()
            encoded.append(from_byte_buffers(ids.astype(ID), offsets * ID.itemsize))
        return pa.concat_arrays(encoded)
