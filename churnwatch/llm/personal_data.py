"""Personal data in texts: fixed patterns, and what a conditional random field finds besides.

The patterns give e-mail addresses, IP addresses, payment cards (with a valid check digit) and phone numbers with
a country code.  A linear-chain conditional random field over the shapes of words adds details written in other
ways, such as ``ann (at) example (dot) org`` or a phone number without a plus sign.  It learns from the small table
``EXAMPLES``.  Words that can't be anything but ordinary, whatever stands beside them, cut a text into short runs;
Viterbi decoding then takes all runs of a slice at once.

Defined cases: null and empty texts have no spans; rows are independent, so repeated rows give repeated results;
an empty table stays empty.  Columns other than the new one are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from churnwatch.llm.text_arrays import LOWER, mix, outline_hashes, slices, span_hashes, words

KINDS = ("email", "ip", "card", "phone")
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType()), T.StructField("pattern", T.BooleanType())])

#: Made-up sentences to learn from.  Square brackets hold a span and its kind.
EXAMPLES = """
write to [email ann (at) example (dot) org] before noon
Write to [email bob.lee (at) example.net] or come by.
her address is [email cara at example dot com] and she reads it daily
mail [email dan [at] example [dot] com] for the list
please ask [email eve(at)example.org] about it
please ask [email fay[at]example.com] about it.
Contact: [email gus_77 (at) mail.example.com]
call [phone 555-201-7788] after six
Call us at [phone (555) 201-7788] today.
our number is [phone 555.201.7788] and the office opens at 9
phone [phone (020) 7946 0018] or ask at the door
ring [phone 020 7946 0018] in the morning
Tel. [phone 030-555-0142] , ask for the manager
fax [phone 555-201-7789] is no longer in use
the server is at 10 in the morning and at 12 again
They met at the station at noon and left at 5.
In 2019 the town had 12,400 people, and in 2021 it had 12,950.
the price rose from 3.50 to 4.75 within 10 days
pages 10-12 and 44-47 hold the list of 1998-2004
version 2.4.1 came out on 2021-04-05 and 2.4.2 on 2021-05-06
at the end of the day the dot on the map was gone
look at example (a) and example (b) below
a table | 12 | 44 | 108 | 7 | of counts | 12.5 | 33
the code 4471 opens the door on floor 12
1 2 3 4 5 6 7 8 9 10 are numbers
on 12/05/2020 the invoice 2020-118 was paid
It was the best of days, and the worst of days; nobody knew.
Die Stadt hat 3.500 Einwohner und liegt an der See.
La ville compte 12 500 habitants et 3 gares.
La casa tiene 12 ventanas y 3 puertas.
order 555-20 and order 555-21 are late
call me when you get there at last
write to me when you can
the phone rang and she said that the number is wrong
of the and to in is it that was for on are as with
the%%% old*** house### stands$$$ by&&& the&&& lake,*** and%%% nobody### lives$$$ there.&&&
Junk%%% text### goes*** on,&&& sign$$$ by*** sign.%%% And### on###
name | place | year | total | Note. | a, | b. | Mean
one | two, | Three | four. | five
again again again again again again again
A line of text. Then one more, and a third; a fourth: "a fifth" (a sixth) - done!
Éva où ça là; über schöne Straße, mañana niño. Élan vital, déjà vu.
Licensed under a license, version 2.0, see https://example.com/licenses for it
key = "a1b2c3d4e5f60718" and token: 9f8e7d6c5b4a3021 in a file
ann@example.org wrote to bob@example.com and to 10.1.2.3 on port 80
+1 (555) 201-7788 and 4111 1111 1111 1111 are found by patterns
Ordinary words end with a comma, a stop. or nothing
"""

SLOTS = 1 << 18
LABELS = len(KINDS) + 1  # 0: ordinary


def _slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, the number of words before each bound, and the feature slots of each word."""
    starts, ends, at = words(data, bounds)
    shape, plain = outline_hashes(data, starts, ends), span_hashes(LOWER[data], starts, ends)
    length = np.minimum(ends - starts, 16).astype(np.uint64)
    own = mix(shape + length * np.uint64(131))
    around = np.concatenate([[0, 0], shape, [0, 0]]).astype(np.uint64)
    wordy = np.concatenate([[0, 0], plain, [0, 0]]).astype(np.uint64)
    n = len(starts)
    filled = np.flatnonzero(at[1:] > at[:-1])
    left, right, left_word, right_word = (x.copy() for x in (around[1:n + 1], around[3:n + 3], wordy[1:n + 1], wordy[3:n + 3]))
    left[at[filled]] = left_word[at[filled]] = right[at[filled + 1] - 1] = right_word[at[filled + 1] - 1] = 0
    columns = [own, shape, plain, mix(own + left * np.uint64(3)), mix(own + right * np.uint64(5)), mix(own + left_word * np.uint64(7)),
               mix(own + right_word * np.uint64(9))]
    salted = [mix(c + np.uint64(k + 1)) % np.uint64(SLOTS - 1) + np.uint64(1) for k, c in enumerate(columns)]
    return starts, ends, at, np.stack([*salted, np.zeros(n, np.uint64)], 1).astype(np.int64)  # slot 0 is always on


def _read_examples() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, their bounds, and the label of every word of EXAMPLES."""
    texts, labels = [], []
    for line in EXAMPLES.strip().splitlines():
        plain, marks, at = "", [], 0
        for m in re.finditer(r"\[(email|phone) ((?:[^\[\]]|\[\w+\])+)\]", line):
            plain += line[at:m.start()]
            marks.append((len(plain), len(plain) + len(m[2]), KINDS.index(m[1]) + 1))
            plain, at = plain + m[2], m.end()
        plain += line[at:]
        texts.append(plain)
        labels += [next((k for a, b, k in marks if a <= w.start() < b), 0) for w in re.finditer(r"\S+", plain)]
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]), np.array(labels)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@lru_cache(1)
def train_field(rounds: int = 150, rate: float = 0.3, decay: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights by slot and label, and by label and next label, from gradient steps on EXAMPLES.

    Before and after each text stands an ordinary word, so one table of transitions is enough.
    """
    data, bounds, labels = _read_examples()
    _, _, at, slots = _slots(data, bounds)
    weights, moves = np.zeros((SLOTS, LABELS)), np.zeros((LABELS, LABELS))
    squares, move_squares = np.full((SLOTS, LABELS), 1e-3), np.full((LABELS, LABELS), 1e-3)
    truth = np.eye(LABELS)[labels]
    used = np.unique(slots)
    for _ in range(rounds):
        score, grad, move_grad = weights[slots].sum(1), np.zeros_like(truth), np.zeros_like(moves)
        for a, b in zip(at[:-1], at[1:]):
            s, n = score[a:b], b - a
            ahead, back = np.empty((n, LABELS)), np.empty((n, LABELS))
            ahead[0], back[-1] = s[0] + moves[0], moves[:, 0]
            for i in range(1, n):
                ahead[i] = s[i] + _log_sum(ahead[i - 1][:, None] + moves, 0)
            for i in range(n - 2, -1, -1):
                back[i] = _log_sum(moves + s[i + 1] + back[i + 1], 1)
            total = _log_sum(ahead[-1] + back[-1], 0)
            grad[a:b] = truth[a:b] - np.exp(ahead + back - total)
            pairs = np.exp(ahead[:-1, :, None] + moves + (s[1:] + back[1:])[:, None, :] - total).sum(0)
            move_grad += truth[a:b - 1].T @ truth[a + 1:b] - pairs
            move_grad[0] += grad[a]
            move_grad[:, 0] += grad[b - 1]
        step = np.zeros((SLOTS, LABELS))
        for k in range(slots.shape[1]):
            np.add.at(step, slots[:, k], grad)
        step = step[used] - decay * weights[used]
        squares[used] += step ** 2
        weights[used] += rate * step / np.sqrt(squares[used])
        move_squares += move_grad ** 2
        moves += rate * move_grad / np.sqrt(move_squares)
    return weights, moves


def best_labels(score: np.ndarray, at: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The likeliest labels of all words, by Viterbi; ``at`` bounds the texts."""
    labels = np.zeros(len(score), np.int8)
    sure = score[:, 0] - score[:, 1:].max(1) > 2 * (moves.max() - moves.min())
    open_ = np.flatnonzero(~sure)
    if not len(open_):
        return labels
    text = np.searchsorted(at, open_, "right")
    firsts = np.flatnonzero((np.diff(open_, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
    lengths = np.diff(np.append(firsts, len(open_)))
    order = np.argsort(-lengths, kind="stable")  # longest first: the runs still going on are always the first ones
    begins, lengths = open_[firsts[order]], lengths[order]
    best = moves[0] + score[begins]
    came: list[np.ndarray] = []
    final = np.zeros(len(begins), np.int8)
    for i in range(1, lengths[0] + 1):
        going = int(np.searchsorted(-lengths, -i, "left"))  # runs longer than i
        final[going:len(best)] = (best[going:] + moves[:, 0]).argmax(1)
        options = best[:going, :, None] + moves
        came.append(options.argmax(1).astype(np.int8))
        best = options.max(1) + (score[begins[:going] + i] if going else 0)
    label = final
    for i in range(int(lengths[0]) - 1, -1, -1):
        here = int(np.searchsorted(-lengths, -i, "left"))
        going = len(came[i])
        label[:going] = came[i][np.arange(going), label[:going]]
        labels[begins[:here] + i] = label[:here]
    return labels


def plausible(kind: str, text: str) -> bool:
    """Whether a labelled run has what its kind can't do without: an at and a dot, or as many digits as a number has."""
    if kind == "phone":
        return 9 <= sum(c in "0123456789" for c in text) <= 15
    return kind == "email" and len(text) <= 200 and bool(re.search(r"\bat\b.*(\bdot\b|\.)", text, re.I | re.S))


_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind and then from left to right."""
    free, sign = 0, text.find("@")
    while sign >= 0:  # an address ends at its first @: only the signs before that one can belong to it
        start = sign
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < sign and (m := _DOMAIN.match(text, sign + 1)):
            yield "email", start, m.end()
            free = m.end()
        sign = text.find("@", max(sign + 1, free))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield "ip", m.start(), m.end()
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                yield kind, m.start(), m.end()


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add the spans of each text, in code points, by kind and then by start; ``pattern`` marks those of the patterns."""
    kept = docs.drop(out)
    place = kept.columns.index(text)
    field = docs.sparkSession.sparkContext.broadcast(tuple(x.astype(np.float32) for x in train_field()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves = field.value
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(place)):
                found: list[list[dict]] = [[] for _ in range(last - first)]
                hints = np.flatnonzero((data == ord("@")) | ((data >= ord("0")) & (data <= ord("9"))))
                for i in np.unique(np.searchsorted(bounds, hints, "right") - 1).tolist():
                    found[i] = [dict(kind=k, start=a, end=b, pattern=True)
                                for k, a, b in pattern_spans(data[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace"))]
                _add_field_spans(found, data, bounds, weights, moves)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, spans)], [*rows.schema.names, out])

    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(out, T.ArrayType(SPAN))]))


def _add_field_spans(found: list[list[dict]], data: np.ndarray, bounds: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> None:
    starts, ends, at, slots = _slots(data, bounds)
    if not len(starts):
        return
    labels = best_labels(sum(weights[slots[:, k]] for k in range(slots.shape[1])), at, moves)
    hits = np.flatnonzero(labels)
    text = np.searchsorted(at, hits, "right") - 1
    opens = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0) | (np.diff(labels[hits], prepend=0) != 0))
    for a, b in zip(opens.tolist(), [*opens[1:].tolist(), len(hits)]):
        i, points = int(text[a]), lambda x, y: int(((data[x:y] & 0xC0) != 0x80).sum())
        start = points(bounds[i], starts[hits[a]])
        end = start + points(starts[hits[a]], ends[hits[b - 1]])
        spelled = data[starts[hits[a]]:ends[hits[b - 1]]].tobytes().decode("utf-8", "replace")
        if plausible(KINDS[labels[hits[a]] - 1], spelled) and all(end <= s["start"] or start >= s["end"] for s in found[i]):
            found[i].append(dict(kind=KINDS[labels[hits[a]] - 1], start=start, end=end, pattern=False))
            found[i].sort(key=lambda s: (KINDS.index(s["kind"]), s["start"]))
