"""Personal data in documents: fixed rules, and a conditional random field.

The rules find e-mail addresses, IP addresses, payment card numbers that pass
the Luhn check, and international phone numbers.  A linear-chain conditional
random field over word shapes, trained from a small labelled table, adds what
the rules can't state, such as phone numbers without a country code.  It reads
the words that hold a digit or an ``@``; any other word is outside by
definition, which parts a text exactly into short independent chains.  Chains
are decoded by Viterbi, many at a time in numpy.

Positions count code points; ends are exclusive.  A model span that overlaps a
rule's span is dropped.

Odd input: a null or empty text has no spans.  Repeated rows and other columns
change nothing.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epirank.llm.common import python_ready
from epirank.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long,by_rule:boolean>>"

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WITH_DIGIT = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")

#: Invented sentences with their personal data in ``{kind|...}``.
LABELLED = (
    "call {phone|555-0134} before noon",
    "call me at {phone|(212) 555-0187} today",
    "phone {phone|212-555-0163} or write",
    "tel {phone|030 5550 1234} office",
    "tel. {phone|(020) 555 0199} ask for Kim",
    "fax {phone|(415) 555-0142} only",
    "mobile {phone|0171 555 0123} evenings",
    "dial {phone|555 0177} now",
    "reach us under {phone|(089) 5550-1177} daily",
    "her number is {phone|646-555-0109} at home",
    "write to {email|kim.lee@mailhost} inside the network",
    "mail {email|ops@intranet} for access",
    "from {email|root@localhost} last night",
    "server {ip|10.0.0.12:8080} is down",
    "connect to {ip|192.168.1.20/24} first",
    "ping {ip|172.16.4.1:22} again",
    "card {card|4000-12** ****-9010} expired",
    "card ending {card|****-****-****-4242} was charged",
    "in 2019 the town had 12,400 people",
    "on 2021-03-14 at 09:30 they met",
    "from 12.05.2020 to 14.06.2020 it rained",
    "version 2.4.1 fixes 17 bugs",
    "chapter 12 pages 114-131",
    "order 4471920033 was shipped on 03/04/2022",
    "invoice 2390417500648960 is open",
    "it costs $1,299.00 or 15% less",
    "the 3rd of 4 parts weighs 20kg",
    "token 5f4dcc3b5aa765d61d8327deb882cf99 expired",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" in the file',
    "see figure 3b and table 7.2",
    "rooms 101 102 and 103",
    "values 0.12 0.45 0.99 1.20 follow",
    "isbn 978-3-16-148410-0 second edition",
    "follow @someone for 10 tips",
    "2 + 2 = 4",
    "row 1 2 3 4 5 6 7 8",
)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind's place in KINDS, end)`` of every rule's matches, leftmost first per kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:  # an address has one @: look left and right of each
        local = text[free:at]
        start = at - len(local) + len(local.rstrip(LOCAL_PART))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        free = at + 1
        if host:
            found.append((start, 0, host.end()))
            free = host.end()
        at = text.find("@", free)
    for numbers in DOTTED.finditer(text):
        if numbers[0].count(".") >= 3:
            start, parts = numbers.start(), numbers[0].split(".")
            for i in range(0, len(parts) - 3, 4):
                four = parts[i : i + 4]
                end = start + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                    found.append((start, 1, end))
                start = end + 1
    for card in CARD.finditer(text):
        digits = [int(c) for c in card[0] if c not in " -"] if len(card[0]) <= 37 else []
        if 14 <= len(digits) <= 19:
            doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            if (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0:
                found.append((card.start(), 2, card.end()))
    if "+" in text:
        for phone in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in phone[0]) <= 15:
                found.append((phone.start(), 3, phone.end()))
    return sorted(found)


def shape(word: str) -> str:
    """Letters as ``x``, runs of them as one; digits as ``0``; the rest as it is."""
    return re.sub(r"[^\W\d_]+", "x", re.sub(r"[0-9]", "0", word))


def chains(text: str) -> list[list[re.Match]]:
    """Runs of neighbouring words that hold a digit or an ``@``."""
    runs: list[list[re.Match]] = []
    for word in WITH_DIGIT.finditer(text):
        if runs and text[runs[-1][-1].end() : word.start()].isspace():
            runs[-1].append(word)
        else:
            runs.append([word])
    return runs


def word_before(text: str, at: int) -> str:
    """The whole word that ends before ``at``, white space between them left out."""
    while at and text[at - 1].isspace():
        at -= 1
    start = at
    while start and not text[start - 1].isspace():
        start -= 1
    return text[start:at]


def features(text: str, run: list[re.Match]) -> list[tuple[str, ...]]:
    """Per word: its shape, its neighbours' shapes, its digits, and the word before the run."""
    before = word_before(text, run[0].start())
    shapes = ["^", *(shape(word[0]) for word in run), "$"]
    return [
        (
            "is " + shapes[i],
            "after " + shapes[i - 1],
            "before " + shapes[i + 1],
            f"digits {min(20, shapes[i].count('0'))}",
            "follows " + (before.lower().strip(".,:;") if i == 1 else ""),
        )
        for i in range(1, len(shapes) - 1)
    ]


class ShapeTagger:
    """Linear-chain conditional random field; labels are outside, begin and inside of each kind."""

    def __init__(self, labelled: tuple[str, ...], rounds: int = 300, rate: float = 0.5, decay: float = 1e-3):
        runs, labels = [], []
        for sentence in labelled:
            text, spans = "", []
            for i, part in enumerate(re.split(r"\{(.*?)\}", sentence)):
                if i % 2:
                    kind, part = part.split("|")
                    spans.append((len(text), len(text) + len(part), KINDS.index(kind)))
                text += part
            for run in chains(text):
                runs.append(features(text, run))
                labels.append([
                    next((1 + 2 * k + (w.start() > a) for a, b, k in spans if w.start() < b and w.end() > a), 0)
                    for w in run
                ])
        names = sorted({name for run in runs for word in run for name in word})
        self.ids = {name: i + 1 for i, name in enumerate(names)}  # 0: a feature never seen
        n = 1 + 2 * len(KINDS)
        self.weights = np.zeros((len(names) + 1, n))
        # From label (rows) to label; outside also stands before and after a chain.
        self.moves = np.zeros((n, n))
        self.barred = np.zeros((n, n))
        for inside in range(2, n, 2):
            self.barred[:, inside] = -1e9
            self.barred[[inside - 1, inside], inside] = 0
        self._fit(runs, labels, rounds, rate, decay)

    def _fit(self, runs: list, labels: list, rounds: int, rate: float, decay: float) -> None:
        """Ascend the log-likelihood: counts seen minus counts expected."""
        seen_weights, seen_moves = np.zeros_like(self.weights), np.zeros_like(self.moves)
        ids = [np.array([[self.ids[name] for name in word] for word in run]) for run in runs]
        for run, tags in zip(ids, labels):
            np.add.at(seen_weights, (run, np.array(tags)[:, None]), 1)
            np.add.at(seen_moves, ([0, *tags], [*tags, 0]), 1)
        for _ in range(rounds):
            weights, moves = -decay * self.weights, -decay * self.moves
            for run in ids:
                node, edge = self._expected(self.weights[run].sum(axis=1))
                np.add.at(weights, run, -node[:, None, :])
                moves -= edge
            self.weights += rate / len(ids) ** 0.5 * (seen_weights + weights)
            self.moves += rate / len(ids) ** 0.5 * (seen_moves + moves)
        self.weights[0] = 0

    def _expected(self, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label and move probabilities of one chain, by forward and backward sums."""
        moves = self.moves + self.barred
        total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
        forward, backward = [moves[0] + emit[0]], [moves[:, 0]]
        for e in emit[1:]:
            forward.append(total(forward[-1][:, None] + moves, 0) + e)
        for e in emit[:0:-1]:
            backward.append(total(moves + (e + backward[-1])[None, :], 1))
        backward.reverse()
        whole = total(forward[-1] + backward[-1], 0)
        node = np.exp(np.array(forward) + np.array(backward) - whole)
        edge = np.zeros_like(moves)
        edge[0] += node[0]
        edge[:, 0] += node[-1]
        for i in range(1, len(emit)):
            edge += np.exp(forward[i - 1][:, None] + moves + (emit[i] + backward[i])[None, :] - whole)
        return node, edge

    def decode(self, runs: list[list[tuple[str, ...]]]) -> list[np.ndarray]:
        """The best labels of each chain; chains of similar length are decoded together."""
        out: list[np.ndarray] = [np.empty(0)] * len(runs)
        moves = self.moves + self.barred
        by_length = sorted(range(len(runs)), key=lambda r: len(runs[r]))
        for length, group in groupby(by_length, key=lambda r: len(runs[r])):
            group = list(group)
            ids = np.array([[[self.ids.get(name, 0) for name in word] for word in runs[r]] for r in group])
            emit = self.weights[ids].sum(axis=2)
            best, back = moves[0] + emit[:, 0], []
            for i in range(1, length):
                ways = best[:, :, None] + moves
                back.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + emit[:, i]
            label = (best + moves[:, 0]).argmax(axis=1)
            path = [label]
            for step in reversed(back):
                label = step[np.arange(len(group)), label]
                path.append(label)
            for r, labels in zip(group, np.array(path[::-1]).T):
                out[r] = labels
        return out


def spans_of(texts: pd.Series, tagger: ShapeTagger) -> pd.Series:
    """All spans of each text, by start, then kind."""
    found = [rule_spans(text or "") for text in texts]
    runs, where = [], []
    for i, text in enumerate(texts):
        for run in chains(text or ""):
            runs.append(features(text, run))
            where.append((i, run))
    added: list[list[tuple[int, int, int]]] = [[] for _ in found]
    for (i, run), labels in zip(where, tagger.decode(runs)):
        for k, label in enumerate(labels):
            if label % 2:  # begin of a kind; what continues it is one more
                last = k
                while last + 1 < len(labels) and labels[last + 1] == label + 1:
                    last += 1
                text, start, end = texts.iloc[i], run[k].start(), run[last].end()
                while start < end and not (text[start].isalnum() or text[start] in "(*"):
                    start += 1
                while end > start and not text[end - 1].isalnum():
                    end -= 1
                if start < end and all(b <= start or end <= a for a, _, b in found[i]):
                    added[i].append((start, int(label) // 2, end))
    return pd.Series([
        [
            {"kind": KINDS[kind], "start": start, "end": end, "by_rule": by_rule}
            for start, kind, end, by_rule in sorted([(*s, True) for s in rules] + [(*s, False) for s in model])
        ]
        for rules, model in zip(found, added)
    ], dtype=object)


def find_personal_data(documents: DataFrame, labelled: tuple[str, ...] = LABELLED) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data in every whole text.

    A span has ``kind``, ``start``, ``end`` and ``by_rule``.  ``labelled`` are
    the sentences from which the random field is trained, on the driver.
    """
    python_ready(documents.sparkSession)
    tagger = ShapeTagger(labelled)
    find = F.pandas_udf(lambda texts: spans_of(texts, tagger), SPANS)
    return documents.select("doc_id", find("text").alias("spans"))


def run_find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how often each rule matched, a digest of the rules' spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(
            F.expr(f"cast(size(filter(spans, s -> s.by_rule and s.kind = '{kind}')) as long)").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(F.expr(listed.format("filter(spans, s -> s.by_rule)")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
