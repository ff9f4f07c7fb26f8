"""Running plain functions over Arrow batches of texts, and remembering words.

Most operators of this package look at each word of each text. Natural text repeats its words,
so the costly part (tokenizing or parsing one word) runs once per distinct word of a task and
is looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ROWS = 2_000  # texts held as Python objects at a time
_UPPER = bytes(range(65, 91))
#: Bytes of `[^\x00-\x2F\x3A-\x60\x7B-\x7F]` after A-Z became a-z; every other byte becomes a blank.
_WORD_BYTES = bytes(
    b + 32 if b in _UPPER else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of a-z, 0-9 and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split() if text else []


def text_function(returns: str, start: Callable[[], Callable[[list], dict]]) -> Callable[..., Column]:
    """A function of one column that returns a struct with the fields of ``returns`` (a DDL string).

    ``start`` runs once per task and returns the function that does the work: it takes some
    values of a batch as a list and returns a list or array for each field.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    fields = to_arrow_schema(StructType.fromDDL(returns))

    @F.arrow_udf(returns)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            parts = []
            for i in range(0, max(1, len(batch)), _ROWS):
                out = work(batch.slice(i, _ROWS).to_pylist())
                columns = [pa.array(out[f.name], type=f.type) for f in fields]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(fields)))
            yield pa.concat_arrays(parts)

    return run


class WordTable:
    """Numbers distinct words and keeps what ``compute`` returns for each of them.

    ``compute`` gets a list of new words and returns one value per word. Once more than ``limit``
    words are known, the table starts afresh at the next batch, so its memory stays bounded.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict = _Numbers()
        self.values: list = []

    def look_up(self, texts: Iterable[list]) -> list[np.ndarray]:
        """For each list of words, the positions of these words in ``values``.

        Give the lists as a generator, so that the words of only one text are held at a time.
        """
        if len(self.values) > self.limit:
            self._clear()
        number = self.numbers.__getitem__
        found = [np.fromiter(map(number, words), np.int32, len(words)) for words in texts]
        self.values.extend(self.compute(list(islice(self.numbers, len(self.values), None))))
        return found


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        n = self[key] = len(self)
        return n
