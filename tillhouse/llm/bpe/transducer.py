"""A minimal acyclic transducer that maps words to their token ids.

Based on Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers" (2000). Each
id is emitted on the first arc that determines it, and equivalent states are merged, so words share
both prefixes and suffixes. The file is an Arrow table of arcs, which workers memory-map and
search in place.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillhouse.llm.ragged import RaggedArray, find

# Sentinel appended to each word. This byte never occurs in UTF-8.
_END_OF_WORD = 0xFF
# An arc's key is source state * 256 + input byte. The start state has the highest id.
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "output": pa.list_(pa.int32()), "target": pa.int64()}
)

type _Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, token ids) entries into the bytes of an Arrow IPC file. Words must be distinct."""
    states = {(): 0}

    def build_state(sorted_entries: list[_Entry], depth: int, n_emitted: int) -> int:
        """Return the state id for entries whose common prefix of ``depth`` bytes has emitted ``n_emitted`` ids."""
        arcs = []
        for byte, group in groupby(sorted_entries, lambda entry: entry[0][depth]):
            group = list(group)
            prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            arcs.append(
                (
                    byte,
                    prefix[n_emitted:],
                    (
                        0
                        if byte == _END_OF_WORD
                        else build_state(group, depth + 1, len(prefix))
                    ),
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    build_state(
        sorted((word + bytes([_END_OF_WORD]), tuple(ids)) for word, ids in entries),
        0,
        0,
    )
    arcs = [
        (state << 8 | byte, ids, target)
        for out_arcs, state in states.items()
        for byte, ids, target in out_arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(arcs, pa.struct(_ARC_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A memory-mapped compiled transducer. All workers on a machine share its pages."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = RaggedArray(
            arcs["output"].values.to_numpy(), arcs["output"].offsets.to_numpy()
        )
        self.states = 1 + (int(self._keys[-1]) >> 8 if len(self._keys) else 0)

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Run a vectorized lookup of words given as bytes. Return a mask of the known words and their token ids."""
        terminated = RaggedArray(
            np.insert(words.values, words.offsets[1:], _END_OF_WORD),
            words.offsets + np.arange(len(words.offsets)),
        )
        matched_arcs = np.full(len(terminated.values), -1, np.int32)
        positions = terminated.offsets[:-1]
        states = np.full(len(positions), self.states - 1)
        while len(positions):
            input_bytes = terminated.values[positions]
            matched_arcs[positions] = arcs = find(self._keys, states << 8 | input_bytes)
            is_active = (arcs >= 0) & (input_bytes != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        is_known = matched_arcs[terminated.offsets[1:] - 1] >= 0
        paths = RaggedArray(matched_arcs, terminated.offsets).take(
            np.flatnonzero(is_known)
        )
        return is_known, self._outputs.take(paths.values).joined(paths.offsets)
