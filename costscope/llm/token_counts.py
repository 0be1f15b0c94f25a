"""Keep token counts current while documents are edited.

A document is a row of segments that end where white space follows another
character. No pre-token crosses such a place, so segments are encoded on their
own. A tree of sums over the segments gives the document's count; an edit
re-encodes only the segments it touches and updates the sums above them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.packing import ByteBpe

NUMBER = re.compile(r"\+?\d(?:[ ()/-]?\d){6,}")   # phone, card and account numbers
MAILBOX = re.compile(r"[\w.+-]")
DOMAIN = re.compile(r"[\w-]+\.[\w.-]*\w")


class TokenTree:
    """Segments of a text with sums of characters and tokens, as a complete binary tree."""

    def __init__(self, text: str, count) -> None:
        self.count, self.encoded = count, 0
        self.leaves = segments(text)
        self.width = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.sums = [(0, 0)] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.sums[self.width + i] = len(leaf), count(leaf)
        for node in range(self.width - 1, 0, -1):
            self._add(node)

    def _add(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def _leaf(self, position: int) -> tuple[int, int]:
        """The segment that holds a position, and the position within it."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.sums[node][0]:
                position -= self.sums[node][0]
                node += 1
        return min(node - self.width, len(self.leaves) - 1), position

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``."""
        size = self.sums[1][0]
        low, _ = self._leaf(max(start - 1, 0))
        high, _ = self._leaf(min(end, max(size - 1, 0)))
        before = start - self._start(low)
        old = "".join(self.leaves[low:high + 1])
        self._set(low, old[:before] + text + old[before + end - start:])
        for leaf in range(low + 1, high + 1):
            self._set(leaf, "")

    def _start(self, leaf: int) -> int:
        node, start = leaf + self.width, 0
        while node > 1:
            if node % 2:
                start += self.sums[node - 1][0]
            node //= 2
        return start

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        self.encoded += len(text)
        node = leaf + self.width
        self.sums[node] = len(text), self.count(text)
        while node > 1:
            node //= 2
            self._add(node)


def segments(text: str) -> list[str]:
    """Parts of about 512 characters that end before white space that follows another character."""
    parts, start = [], 0
    while len(text) - start > 512:
        cut = re.compile(r"\S(?=\s)").search(text, start + 512)
        if not cut:
            break
        parts.append(text[start:cut.end()])
        start = cut.end()
    return [*parts, text[start:]]


def _next_address(text: str, start: int) -> tuple[int, int] | None:
    """The first e-mail address from ``start`` on. Each ``@`` is looked up first and
    extended to both sides, so a text without spaces is not searched again from every letter."""
    at = text.find("@", start)
    while at >= 0:
        first = at
        while first > start and MAILBOX.match(text[first - 1]):
            first -= 1
        domain = DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            return first, domain.end()
        start = at + 1
        at = text.find("@", start)
    return None


def personal_data(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of e-mail addresses and long numbers, in order and without overlap."""
    end, address, number = 0, _next_address(text, 0), NUMBER.search(text)
    while address or number:
        if address and (number is None or address[0] <= number.start()):
            start, end = address
        else:
            start, end = number.span()
        yield start, end
        if address and address[0] < end:
            address = _next_address(text, end)
        if number and number.start() < end:
            number = NUMBER.search(text, end)


def count_after_edits(edited: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_edits, n_tokens_after, n_reencoded) for documents
    with columns doc_id, text and edits array<struct<start, end, text>>.

    Edits give character positions in the original text, in order and without
    overlap. ``n_reencoded`` counts the characters that had to be encoded again.
    Null texts are empty, and null edits are none. All rows are returned.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(definition)
        count = lambda text: len(tokenizer.ids(text)) if text else 0
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2)):
                tree, edits = TokenTree(text.as_py() or "", count), edits.as_py() or []
                before = tree.tokens
                for edit in reversed(edits):   # from the end, so that earlier positions stay valid
                    tree.replace(edit["start"], edit["end"], edit["text"])
                rows.append((before, len(edits), tree.tokens, tree.encoded))
            names = ("n_tokens", "n_edits", "n_tokens_after", "n_reencoded")
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | {
                name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})

    return edited.select(F.col("doc_id").cast("bigint"), "text", "edits").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, n_edits bigint, n_tokens_after bigint, n_reencoded bigint")


def mask_edits(docs: DataFrame, find: Callable[[str], Iterable[tuple[int, int]]] = personal_data, mask: str = "[masked]") -> DataFrame:
    """Documents with the edits that put ``mask`` in place of everything that ``find`` points out in a text."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))
        for batch in batches:
            edits = [[{"start": start, "end": end, "text": mask} for start, end in find(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)], ["doc_id", "text", "edits"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        look, "doc_id bigint, text string, edits array<struct<start:bigint,end:bigint,text:string>>")
