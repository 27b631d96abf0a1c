"""SentencePiece encoding and decoding as a shortest path through a weighted transducer."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from cohortline.llm.texts import chunks, id_and_text

MARK = "▁"
_NORMAL, _USER_DEFINED, _BYTE, _BPE = 1, 4, 6, 2


class PieceTransducer(dict):
    """Transducer of a byte-fallback BPE model; as a mapping it gives the piece ids (packed) of one unit of text.

    The normaliser puts one space first and reads the model's mark for a space
    as a space, so that most text stays ASCII.  Arcs are
    pieces, plus the bytes of each character that is no piece.  Two arcs in a
    row weigh nothing if merging their joint text by the model's priorities
    ends in just these two, and infinitely much otherwise.  A text has exactly
    one path of finite weight, and it is the model's own segmentation.  No
    piece goes on past a word into the next space, so a text is searched unit
    by unit; found units are remembered, up to ``max_units`` at once.
    """

    def __init__(self, model: bytes, max_units: int = 500_000):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != _BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or not spec.escape_whitespaces:
            raise ValueError("only models that keep characters and white space are supported")
        if any(p.type == _USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.max_units = max_units
        codes = [i.to_bytes(4, "little") for i in range(len(proto.pieces))]
        self.ids = {p.piece.replace(MARK, " "): codes[i] for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = {p.piece.replace(MARK, " "): p.score for p in proto.pieces if p.type == _NORMAL}
        self.names = {i: p for p, i in self.ids.items()}
        places = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.bytes = [codes[places[f"<0x{b:02X}>"]] for b in range(256)]
        outputs = [p.piece.replace(MARK, " ").encode() if p.type == _NORMAL else bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else b"" for p in proto.pieces]
        self.output = np.frombuffer(b"".join(outputs), np.uint8)
        self.sizes = np.fromiter(map(len, outputs), np.int64, len(outputs))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.longest = max(map(len, self.ids), default=1)
        if any(" " in p.lstrip(" ") for p in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.units = re.compile(" +[^ ]*|[^ ]+")
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge characters by priority: the best-scored joint piece first, the leftmost of equals."""
        parts = list(text)
        while True:
            joint = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not joint:
                return parts
            i = min(joint)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def free(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` (empty at the start) at no cost."""
        if len(self.pairs) >= self.max_units:
            self.pairs.clear()
        self.pairs[left, right] = free = self.merged(left + right) == ([left, right] if left else [right])
        return free

    def __missing__(self, unit: str) -> bytes:
        """Ids of the shortest path over ``unit``: that of a shorter start of it, and one more arc.

        Every start of a unit has one path of finite weight, too, so the last
        arc is the only one that may follow the path before it.  Starts are
        remembered like units; many words share them.
        """
        if len(unit) > 48:
            return self._long(unit)
        ids, pairs = self.ids, self.pairs
        for i in range(max(0, len(unit) - self.longest), len(unit)):
            arc = unit[i:]
            if arc in ids or i == len(unit) - 1:
                before = self[unit[:i]] if i else b""
                last = self.names.get(before[-4:], unit[i - 1]) if i else ""
                free = pairs.get((last, arc))
                if self.free(last, arc) if free is None else free:
                    break
        if len(self) >= self.max_units:
            self.clear()
        self[unit] = found = before + self.arc_ids(arc)
        return found

    def _long(self, unit: str) -> bytes:
        """The same path for a unit too long to remember, found start by start."""
        arcs = [""]
        for end in range(1, len(unit) + 1):
            for i in range(max(0, end - self.longest), end):
                arc = unit[i:end]
                if arc in self.ids or i == end - 1:
                    free = self.pairs.get((arcs[i], arc))
                    if self.free(arcs[i], arc) if free is None else free:
                        break
            arcs.append(arc)
        found, end = [], len(unit)
        while end:
            found.append(self.arc_ids(arcs[end]))
            end -= len(arcs[end])
        return b"".join(reversed(found))

    def arc_ids(self, arc: str) -> bytes:
        """The piece of an arc, or the bytes of a character that is no piece."""
        return self.ids.get(arc) or b"".join(self.bytes[b] for b in arc.encode())

    def packed(self, text: str) -> bytes:
        """Piece ids of a text as 32-bit numbers; an empty text has none."""
        return b"".join(map(self.__getitem__, self.units.findall(" " + text.replace(MARK, " ")))) if text else b""

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), "<i4").tolist()

    def decode(self, ids: np.ndarray) -> str:
        """Text of piece ids: the arcs read backwards, without the first space."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.output[at].tobytes()[1:].decode("utf-8", "replace")


def read_model(path: str) -> bytes:
    """Bytes of a model file on the machine that starts the job; they travel to the tasks with the code."""
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, decoded: bool = False) -> DataFrame:
    """Piece ids of every whole text: ``doc_id``, ``pieces`` and ``n_pieces``; NULL and empty texts have none.

    With ``decoded`` the text that the ids decode to comes along, from the same
    task, as :func:`decode_pieces` would add it.

    Repeated rows are encoded each.  Bytes that are not UTF-8 count as the
    replacement character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model)
        for ids, texts, _ in chunks(batches):
            found = [transducer.packed(t.decode("utf-8", "replace")) for t in texts]
            sizes = np.fromiter((len(x) // 4 for x in found), np.int32, len(found))
            flat = np.frombuffer(b"".join(found), "<i4")
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(flat))
            columns = [pa.array(ids, pa.int64()), lists, pa.array(sizes)]
            if decoded:
                columns.append(pa.array([transducer.decode(np.frombuffer(x, "<i4")) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pieces", "n_pieces", "decoded"][: len(columns)])

    return id_and_text(docs).mapInArrow(run, "doc_id long, pieces array<int>, n_pieces int" + ", decoded string" * decoded)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The encoded rows with ``decoded``, the text of their pieces (empty if there are none or they are NULL)."""
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [transducer.decode(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32)) for x in part.column("pieces")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{kept}, decoded string")
