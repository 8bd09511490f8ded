"""Sampled SentencePiece segmentations by forward filtering and backward sampling, and their decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import mix64, slices

SPACE = "▁"
#: Characters whose lattice is held at once, if there are cuts; bounds a task's memory.
HELD = 100_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the tables that tell most runs of characters from pieces before their search.
SEEN_BITS = 18


def extended(key: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The keys of runs of characters with one more character each."""
    return (key + codes + np.uint64(1)) * MULTIPLIER


def marked(keys: np.ndarray) -> np.ndarray:
    seen = np.zeros(1 << SEEN_BITS, bool)
    seen[keys >> np.uint64(64 - SEEN_BITS)] = True
    return seen


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback, with a weight for each.

    The scores of a BPE model are merge ranks. By Zipf's law the piece of rank r gets the
    weight (r + 1) ** -sharpness: the larger ``sharpness``, the fewer and longer the pieces.
    """

    def __init__(self, model: bytes, sharpness: float):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        bytes_of: list[bytes] = [b""] * count
        self.byte_piece = np.zeros(256, np.int32)
        self.pieces: dict[str, tuple[int, float]] = {}
        for i in range(count):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                bytes_of[i], self.byte_piece[value] = bytes([value]), i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.pieces[piece.replace(SPACE, " ")] = i, (1 - processor.get_score(i)) ** -sharpness
                bytes_of[i] = piece.replace(SPACE, " ").encode()
        #: The bytes of all pieces in a row, and where each piece's lie.
        self.all_bytes = np.frombuffer(b"".join(bytes_of), np.uint8)
        self.byte_sizes = np.array([len(b) for b in bytes_of], np.int64)
        self.byte_starts = np.cumsum(self.byte_sizes) - self.byte_sizes
        #: A character without a piece of its own counts as this one, until it is spelled in bytes.
        self.spelled = count
        self.log_weight = np.full(count + 1, np.log(1e-9))
        for i, weight in self.pieces.values():
            self.log_weight[i] = np.log(weight)
        #: The piece of each single character.
        self.single = np.full(0x110000, self.spelled, np.int32)
        for piece, (i, _) in self.pieces.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i
        #: For each length from 2 on the pieces' sorted keys, their ids and characters.
        self.lengths = []
        longest = max(map(len, self.pieces))
        #: For each length, by a key's first bits: whether pieces have it (1), and whether longer pieces begin with it (2).
        self.seen = np.zeros((longest, 1 << SEEN_BITS), np.uint8)
        for length in range(2, longest + 1):
            known = [(p, i) for p, (i, _) in self.pieces.items() if len(p) == length]
            chars = np.array([[ord(c) for c in p] for p, _ in known], np.uint32).reshape(-1, length)
            keys = np.zeros(len(known), np.uint64)
            for place in range(length):
                keys = extended(keys, chars[:, place])
                self.seen[place, keys >> np.uint64(64 - SEEN_BITS)] |= 1 if place == length - 1 else 2
            order = np.argsort(keys)
            self.lengths.append((keys[order], np.array([i for _, i in known], np.int32)[order], chars[order].T.copy()))
        pairs = np.array([[ord(a), ord(b)] for a, b in {pair for p in self.pieces for pair in zip(p, p[1:])}], np.uint32)
        self.pairs = marked(extended(extended(np.zeros(len(pairs), np.uint64), pairs[:, 0]), pairs[:, 1]))

    def cuts(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where parts begin: at ``texts``, and between characters that are neighbours in no piece, as every segmentation is cut there."""
        keys = extended(extended(np.zeros(max(len(codes) - 1, 0), np.uint64), codes[:-1]), codes[1:])
        cut = ~self.pairs[keys >> np.uint64(64 - SEEN_BITS)]
        cut[texts[texts > 0] - 1] = True
        return np.concatenate([[0], np.flatnonzero(cut) + 1])

    def matches(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, last character and id of the pieces that occur. The keys find pieces, their characters decide."""
        begun, key = np.arange(len(codes)), extended(np.zeros(len(codes), np.uint64), codes)
        seen = self.seen[0][key >> np.uint64(64 - SEEN_BITS)]
        found = [(begun, self.single[codes])]
        for length, (keys, ids, chars) in enumerate(self.lengths, 2):
            # Only runs with which longer pieces begin go on.
            more = np.flatnonzero((seen & 2).astype(bool) & (begun <= len(codes) - length))
            begun = begun[more]
            key = extended(key[more], codes[begun + (length - 1)])
            seen = self.seen[length - 1][key >> np.uint64(64 - SEEN_BITS)]
            whole = np.flatnonzero(seen & 1)
            start, wanted = begun[whole], key[whole]
            at = np.searchsorted(keys, wanted)
            at[at == len(keys)] = 0
            same = keys[at] == wanted
            start, at = start[same], at[same]
            same = np.ones(len(start), bool)
            for place in range(length):
                same &= codes[start + place] == chars[place][at]
            if not same.all():
                start, at = start[same], at[same]
            found.append((start + length - 1, ids[at]))
        return found


def sample_pieces(vocabulary: Vocabulary, codes: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each character the piece that ends there in the sampled segmentation, or -1.

    ``starts`` are the places of ``Vocabulary.cuts``, between which the lattices are
    independent; ``draws`` has a random number from 0 to 1 for each character.
    """
    sizes = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    # Nodes are characters, dealt by their place in their part: all parts are filtered side by side.
    order = np.argsort(place.astype(np.min_scalar_type(place.max())), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(codes))
    matches = []
    for length, (last, ids) in enumerate(vocabulary.matches(codes), 1):
        inside = place[last] >= length - 1
        matches.append((last, ids) if inside.all() else (last[inside], ids[inside]))  # runs of spaces may begin in the text before
    ways = np.zeros(len(codes), np.int64)
    for last, _ in matches:
        ways[rank[last]] += 1
    first = np.concatenate([[0], np.cumsum(ways)])
    free, piece, back = first[:-1].copy(), np.empty(first[-1], np.int32), np.empty(first[-1], np.int64)
    for length, (last, ids) in enumerate(matches, 1):
        node = rank[last]
        way = free[node]
        free[node] = way + 1
        piece[way] = ids
        back[way] = np.where(length > place[last], len(codes), last - length)  # the last entry of reach is the start

    # Forward filtering: reach is the log weight of all segmentations up to a character.
    reach, share = np.zeros(len(codes) + 1), np.empty(len(piece))
    weight = vocabulary.log_weight[piece]
    nodes = np.concatenate([[0], np.cumsum(np.bincount(place))])
    for a, b in zip(nodes[:-1].tolist(), nodes[1:].tolist()):
        own = slice(first[a], first[b])
        total = reach[back[own]] + weight[own]
        begins = first[a:b] - first[a]
        top = np.maximum.reduceat(total, begins)
        total = np.exp(total - np.repeat(top, ways[a:b]))
        sums = np.add.reduceat(total, begins)
        share[own] = total / np.repeat(sums, ways[a:b])
        reach[order[a:b]] = top + np.log(sums)
    share[first[1:] - 1] = 2  # the last way takes what is left

    # Backward sampling: from the end of each part, a way is drawn by its share in its node's weight.
    chosen = np.full(len(codes), -1, np.int32)
    node = starts + sizes - 1
    while len(node):
        edge, draw = first[rank[node]], draws[node]
        over = np.flatnonzero(draw >= share[edge])
        while len(over):
            draw[over] -= share[edge[over]]
            edge[over] += 1
            over = over[draw[over] >= share[edge[over]]]
        chosen[node] = piece[edge]
        node = back[edge]
        node = node[node < len(codes)]
    return chosen


def encode_texts(vocabulary: Vocabulary, texts: list[str], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts, and where each text's end. ``rows`` has a random 64-bit number for each text."""
    spaced = [" " + t if t else "" for t in texts]
    lengths = np.fromiter(map(len, spaced), np.int64, len(spaced))
    codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    text_starts = np.cumsum(lengths) - lengths
    starts = vocabulary.cuts(codes, text_starts[lengths > 0])
    blocks = np.flatnonzero(np.diff(starts // HELD, prepend=-1))
    ids, sizes = [], np.zeros(len(codes) + 1, np.int64)
    for a, b in zip(blocks, np.append(blocks[1:], len(starts))):
        start, end = starts[a], starts[b] if b < len(starts) else len(codes)
        places = np.arange(start, end)
        text = np.searchsorted(text_starts + lengths, places, "right")
        keys = mix64(mix64(rows[text]) + (places - text_starts[text]).astype(np.uint64) * MULTIPLIER)
        own = codes[start:end]
        chosen = sample_pieces(vocabulary, own, starts[a:b] - start, (keys >> np.uint64(11)) * 2.0**-53)
        ends = np.flatnonzero(chosen >= 0)
        pieces, bytes_each = chosen[ends], np.ones(len(ends), np.int64)
        spelled = pieces == vocabulary.spelled
        signs = own[ends[spelled]]
        bytes_each[spelled] += (signs > 0x7F).astype(np.int64) + (signs > 0x7FF) + (signs > 0xFFFF)
        values = np.frombuffer(signs.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
        written = np.repeat(pieces, bytes_each)
        written[np.repeat(spelled, bytes_each)] = vocabulary.byte_piece[values]
        ids.append(written)
        sizes[start + ends + 1] = bytes_each
    return np.concatenate(ids), np.cumsum(sizes)[text_starts + lengths]


def decode_texts(vocabulary: Vocabulary, ids: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The texts that piece ids spell, without the space before each; ``ends`` is where each text's ids end."""
    sizes = vocabulary.byte_sizes[ids]
    reached = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(vocabulary.byte_starts[ids] - reached[:-1], sizes) + np.arange(reached[-1])
    spelled = vocabulary.all_bytes[places]
    bounds = reached[np.concatenate([[0], ends])]
    filled = np.diff(bounds) > 0
    kept = np.ones(len(spelled), bool)
    kept[bounds[:-1][filled]] = False
    offsets = (bounds - np.concatenate([[0], np.cumsum(filled)])).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(spelled[kept]))
    texts.validate(full=True)
    return texts


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
    sharpness: float = 1.0,
) -> DataFrame:
    """``id`` and ``pieces`` (array of piece ids) of each row: a segmentation drawn at random.

    ``lossless`` tells whether decoding the pieces gave back the text.

    Each segmentation of a text into pieces has a probability in proportion to the product of
    its pieces' weights. The draw depends only on ``seed``, the row's id and its text, so it is
    the same on every run and however the rows are dealt. As usual for such models, a space is
    put before the text. Characters without a piece, and the sign that stands for a space in
    the model, are spelled in bytes, so that ``decode_pieces`` gives back every text.

    A null text has null pieces, an empty one none. Rows with a null id are encoded like
    others, and repeated rows alike.
    """
    model = _model(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model, sharpness)
        for part in slices(batches, "text"):
            row = part.column("row").to_numpy().view(np.uint64)
            ids, ends = encode_texts(vocabulary, [t or "" for t in part.column("text").to_pylist()], row)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            missing = part.column("text").is_null()
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=missing)
            lossless = pc.equal(decode_texts(vocabulary, ids, ends), pc.fill_null(part.column("text").cast(pa.string()), ""))
            yield pa.record_batch([part.column("id"), listed, lossless], ["id", "pieces", "lossless"])

    rows = documents.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("row"),
        F.col(text_column).cast("string").alias("text"),
    )
    return rows.mapInArrow(encode, "id bigint, pieces array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``id`` and ``text`` of each row of ``id`` and ``pieces``; null pieces give a null text."""
    model = _model(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model, 1.0)
        for batch in batches:
            pieces = batch.column("pieces")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(), dtype=np.int64)
            texts = decode_texts(vocabulary, pieces.flatten().to_numpy(), ends)
            texts = pc.if_else(pieces.is_null(), pa.scalar(None, pa.string()), texts)
            yield pa.record_batch([batch.column("id"), texts], ["id", "text"])

    return encoded.select("id", "pieces").mapInArrow(decode, "id bigint, text string")


def sampled_pieces(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """``doc_id``, ``pieces`` and ``n_pieces`` of each document, and whether decoding them gives back its text (``lossless``)."""
    model = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(documents, model)
    return encoded.select(F.col("id").alias("doc_id"), "pieces", F.size("pieces").alias("n_pieces"), "lossless")
