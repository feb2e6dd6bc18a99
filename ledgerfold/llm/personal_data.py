"""Personal data: exact patterns plus a semi-Markov conditional random field.

Patterns find emails, IP addresses, card and phone numbers whose form is beyond
doubt. The random field then reads every stretch of text around digits and at
signs. It scores whole candidate spans by their shape and surroundings, and a
dynamic program over spans of at most ``MAX_SPAN`` tokens picks boundaries and
kinds together. Its spans are added where no pattern matched, so cards with a
wrong check digit and credentials are found as well. The field is fitted when a
job starts, on examples that are made up from the usual written forms.

A null text is empty. Offsets count code points; ends are exclusive. Repeated
rows are searched alike.
"""

from __future__ import annotations

import math
import random
import re
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.text import read_table

Span = tuple[int, int]
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
MAX_SPAN = 5
#: Scores are remembered for this many spans of at most this many characters.
KNOWN_SPANS, KNOWN_LENGTH = 50_000, 64

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Looking behind skips starts inside a run of digits, which keeps long runs linear and loses no match.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Leftmost matches of a local part, an at sign and a dotted domain, found from the at signs outwards."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def base_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each base kind, leftmost first and without overlap inside a kind."""
    def digits(m: re.Match) -> str:
        return _NOT_DIGITS.sub("", m[0])

    return {
        "email": emails(text),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
    }


# The random field. A sequence is a list of tokens (start, end) in a text; a segmentation is a list of
# (first token, token after the last, kind), where kind "" covers a single token that is no personal data.
_REGION = re.compile(r"(?<!\S)[^\s]*[0-9@][^\s]*(?:[\x20][^\s]*[0-9@][^\s]*)*")
_TOKEN = re.compile(r"[^\s]+")
_EDGES = " .,;:!?\"'#*%&$|<>[]{}="
_ONE_DIGIT = str.maketrans("012345678", "999999999")
_SECRET_WORDS = {"token", "key", "secret", "password", "passwd", "pwd", "apikey", "api_key", "credential"}


def _core(text: str, start: int, end: int) -> Span:
    """The span without punctuation at its edges."""
    inner = text[start:end]
    left = len(inner) - len(inner.lstrip(_EDGES))
    return start + left, max(start + left, start + len(inner.rstrip(_EDGES)))


def _after_secret_word(text: str, start: int) -> bool:
    """Whether the last word before ``start`` announces a credential."""
    return bool(before := re.findall(r"[\w]+", text[max(0, start - 24):start].lower())) and before[-1] in _SECRET_WORDS


def span_features(text: str, start: int, end: int, tokens: int) -> list[str]:
    """Features of a whole candidate span and of the word before it."""
    start, end = _core(text, start, end)
    inner = text[start:end]
    digits = sum(c in "0123456789" for c in inner)
    letters = sum(map(str.isalpha, inner))
    groups = [len(g) for g in re.findall("[0-9]+", inner)]
    marks = "".join(c for c in "@+()./:-" if c in inner)
    return ["bias", f"digits {min(digits, 20)}", f"marks {marks}", f"groups {min(len(groups), 6)}", f"tokens {tokens}",
            f"lengths {groups[:8]}", f"leading zero {inner.startswith('0')} {min(digits, 13)} {tokens}", f"uneven {len(groups) > 1 and len(set(groups[:-1])) > 1} {min(digits, 13)}",
            f"letters {min(letters, 1)} long {len(inner) >= 20}", f"hex {len(inner) >= 16 and letters > 0 < digits and inner.isalnum()}",
            f"dotted {inner.count('.')} {max(groups, default=0) <= 3}", f"secret word {_after_secret_word(text, start)}",
            f"at {inner.count('@')} {'.' in inner.rpartition('@')[2]}", f"13+ digits only {digits >= 13 and not letters}"]


class SpanField:
    """Weights of (kind, feature) and (kind, next kind), fitted by likelihood."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)
        self.known: dict[tuple[str, bool, bool, int], tuple[tuple[str, float], ...]] = {}

    def _scores(self, text: str, tokens: list[Span]) -> dict[tuple[int, int], tuple[list[str], dict[str, float]]]:
        out = {}
        for i in range(len(tokens)):
            for j in range(i + 1, min(i + MAX_SPAN, len(tokens)) + 1):
                features = span_features(text, tokens[i][0], tokens[j - 1][1], j - i)
                kinds = KINDS if j - i > 1 else ("", *KINDS)
                out[i, j] = features, {k: sum(self.weights.get((k, f), 0.0) for f in features) for k in kinds}
        return out

    def _kind_scores(self, text: str, start: int, end: int, tokens: int) -> tuple[tuple[str, float], ...]:
        """Each kind with its score for one span. Short spans that differ in digits only are scored once."""
        known = None
        if end - start <= KNOWN_LENGTH:
            first = _core(text, start, end)[0]
            known = text[start:end].translate(_ONE_DIGIT), _after_secret_word(text, first), text[first:first + 1] == "0", tokens
            if known in self.known:
                return self.known[known]
        features = span_features(text, start, end, tokens)
        kinds = KINDS if tokens > 1 else ("", *KINDS)
        scores = tuple((k, sum(self.weights.get((k, f), 0.0) for f in features)) for k in kinds)
        if known and len(self.known) < KNOWN_SPANS:
            self.known[known] = scores
        return scores

    def decode(self, text: str, start: int, end: int) -> list[tuple[int, int, str]]:
        """The personal data in the best segmentation of a stretch of text, as (start, end, kind).

        Only a few bytes are kept for each token, so a stretch may be millions of tokens long.
        """
        starts, ends, firsts, kinds = array("q"), array("q"), array("q"), bytearray()
        names, totals = ("", *KINDS), deque([0.0], MAX_SPAN)
        for token in _TOKEN.finditer(text, start, end):
            starts.append(token.start())
            ends.append(token.end())
            j = len(starts)
            best = max((totals[-n] + score, j - n, kind) for n in range(1, len(totals) + 1)
                       for kind, score in self._kind_scores(text, starts[j - n], token.end(), n))
            totals.append(best[0])
            firsts.append(best[1])
            kinds.append(names.index(best[2]))
        out, j = [], len(starts)
        while j:
            i = firsts[j - 1]
            if kinds[j - 1]:
                out.append((starts[i], ends[j - 1], names[kinds[j - 1]]))
            j = i
        return out[::-1]

    def learn(self, text: str, tokens: list[Span], truth: list[tuple[int, int, str]], rate: float) -> None:
        """One gradient step on the log-likelihood of ``truth``, from forward and backward sums."""
        self.known.clear()
        scores, n = self._scores(text, tokens), len(tokens)
        ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
        for (i, j), (_, by_kind) in sorted(scores.items(), key=lambda x: x[0][1]):
            ahead[j] += ahead[i] * sum(map(math.exp, by_kind.values()))
        for (i, j), (_, by_kind) in sorted(scores.items(), key=lambda x: -x[0][0]):
            behind[i] += behind[j] * sum(map(math.exp, by_kind.values()))
        for (i, j), (features, by_kind) in scores.items():
            for kind, score in by_kind.items():
                step = rate * (((i, j, kind) in truth) - ahead[i] * math.exp(score) * behind[j] / ahead[n])
                for f in features:
                    self.weights[kind, f] += step


def made_up_examples(n: int = 800, seed: int = 7) -> Iterator[tuple[str, list[tuple[str, str]]]]:
    """Short texts with their parts as (string, kind); all numbers, names and credentials are made up."""
    r = random.Random(seed)

    def number(k: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(k))

    def name() -> str:
        return "".join(r.choice("abcdefghiklmnoprstu") for _ in range(r.randint(2, 9)))

    makers = [
        ("email", lambda: f"{name()}{r.choice(['', '.', number(2)])}{name()}@{name()}.{r.choice(['com', 'org', 'example.net'])}"),
        ("ip", lambda: ".".join(str(r.randint(0, 255)) for _ in range(4))),
        ("card", lambda: r.choice([number(16), number(15), " ".join(number(4) for _ in range(4)), "-".join(number(4) for _ in range(4))])),
        ("phone", lambda: r.choice([f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}", f"+{number(2)} {number(3)} {number(7)}",
                                    f"({number(3)}) {number(3)}-{number(4)}", f"+{number(11)}", f"{number(3)}-{number(3)}-{number(4)}",
                                    f"0{number(2)} {number(4)} {number(4)}", f"0{number(3)} {number(r.randint(6, 8))}", f"0{number(2)}/{number(7)}",
                                    " ".join(["0" + number(1), *(number(2) for _ in range(4))])])),
        ("secret", lambda: "".join(r.choice("0123456789abcdef") for _ in range(r.choice([32, 40, 64])))),
        ("", lambda: r.choice([number(r.randint(1, 6)), f"{number(1)}.{number(1)}", f"{number(1)}.{number(1)}.{number(2)}", f"{number(2)}%",
                               f"{number(4)}-{number(2)}-{number(2)}", f"{number(2)}:{number(2)}", f"{number(3)},{number(3)}",
                               f"{name()}{number(2)}", f"@{name()}", f"{number(4)}-{number(4)}", f"{number(10)}",
                               f"97{r.choice('89')}-{number(1)}-{number(2)}-{number(6)}-{number(1)}"])),
        ("", lambda: " ".join(number(r.randint(1, 6)) for _ in range(r.randint(3, 12)))),
    ]
    for _ in range(n):
        parts = []
        for kind, make in r.choices(makers, k=r.randint(1, 3)):
            before = r.choice(["token = \"", "key: ", "password="]) if kind == "secret" else ""
            parts.append((before + make() + r.choice(["", "", ".", ",", "!!", "***"]), kind))
        yield f"{name()} " + " ".join(p for p, _ in parts), parts


def fitted_field(passes: int = 4) -> SpanField:
    field, examples = SpanField(), list(made_up_examples())
    for step in range(passes):
        for text, parts in examples:
            tokens, truth, at = [], [], text.index(" ") + 1
            for part, kind in parts:
                own = [(at + m.start(), at + m.end()) for m in _TOKEN.finditer(part)]
                if kind in ("secret", ""):
                    truth += [(len(tokens) + k, len(tokens) + k + 1, "") for k in range(len(own) - 1)]
                    truth.append((len(tokens) + len(own) - 1, len(tokens) + len(own), kind))
                else:
                    truth += [(len(tokens), len(tokens) + len(own), kind)]
                tokens += own
                at += len(part) + 1
            field.learn(text, tokens, truth, 0.3 / (1 + step))
    return field


def all_spans(text: str, field: SpanField) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The base spans, and all spans with those that the field adds."""
    base = base_spans(text)
    taken = sorted(s for spans in base.values() for s in spans)
    every = {kind: list(base.get(kind, ())) for kind in KINDS}
    k = 0
    for region in _REGION.finditer(text):
        if len(_NOT_DIGITS.sub("", region[0])) < 3 and "@" not in region[0]:
            continue
        for first, last, kind in field.decode(text, *region.span()):
            start, end = _core(text, first, last)
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if start < end and not any(a < end and start < b for a, b in _from(taken, k, end)):
                every[kind].append((start, end))
    return base, {kind: sorted(spans) for kind, spans in every.items()}


def _from(spans: list[Span], k: int, end: int) -> Iterator[Span]:
    while k < len(spans) and spans[k][0] < end:
        yield spans[k]
        k += 1


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans.get(kind, ()))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts of the base kinds, ``base`` and ``spans`` (kind:start:end, comma-joined) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(fitted_field().weights))

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base string, spans string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = SpanField()
        field.weights.update(shared.value)
        for batch in batches:
            rows = []
            for text in batch:
                base, every = all_spans(text, field)
                rows.append((*(len(base[kind]) for kind in BASE_KINDS), _listed(base), _listed(every)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])

    return docs.select("doc_id", search(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
