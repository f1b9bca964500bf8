"""Personal data and credentials, found by patterns and by a skip-chain random field.

Patterns find what has a fixed form. The field labels every word that holds a
digit or an at sign. Its potentials are counted over the whole corpus from the
words that the patterns have or have not marked: how often a form of word has
each label, how labels follow each other, and how often two words with the same
letters and digits have the same label. The last ones join distant words of a
document, so loopy message passing makes their labels agree; a phone number that
lacks its country code is found because of its form and its other mentions, and
a password that a text assigns once is found wherever the text repeats it.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import map_batches

#: What the patterns find alone, and what is found beside it.
KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*KINDS, "secret")
# A match starts where a run of digits does, so long runs take linear time.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
ADDRESS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A value that is assigned to a name for credentials.
SECRET = re.compile(r"(?i)(?:token|secret|password|passwd|api[_-]?key)[\"']?\x20{0,3}[=:]\x20{0,3}[\"']?([^\s\"',;]{8,})")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGE = "\"'.,;:!?<>[]{}#$%&*|"
#: Counters that the forms of words are hashed into; their table is the same size for any corpus.
FORMS = 1 << 16
#: Changes between letters, digits and signs from which only a word's length tells its form.
MIXED = 12
#: What each label of a form is given beside its count, as a share of the form's
#: count: a form that no pattern matches stays open to its links in any corpus.
OPEN = 0.01
#: The same for pairs of labels, as a share of the rarer label's pairs.
OPEN_PAIRS = 0.002
#: A word is marked when its label is at least so likely.
SURE = 0.9
LABELS = len(ALL_KINDS) + 1  # 0: not personal


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """(start, end) of all e-mail addresses. Each at sign is tried once, with the
    characters before it that no address or at sign has taken."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(ADDRESS))
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def holds(kind: str, text: str) -> bool:
    """Whether ``text``, which looks like ``kind``, can be one."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return emails(text) == [(0, len(text))] if kind == "email" else len(text) >= 8


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in KINDS, end) of all pattern matches that pass their check, by start."""
    found = [(start, 0, end) for start, end in emails(text)]
    for k, kind in enumerate(KINDS[1:], 1):
        if kind != "phone" or "+" in text:
            found += [(m.start(), k, m.end()) for m in PATTERNS[kind].finditer(text) if holds(kind, m.group())]
    return sorted(found)


def unclear_spans(text: str) -> list[tuple[int, int]]:
    """Where a phone number may have run into the numbers after it: matches with
    too many digits. Their words are neither personal nor not when labels are counted."""
    matches = PATTERNS["phone"].finditer(text) if "+" in text else ()
    return [m.span() for m in matches if len(re.sub("[^0-9]", "", m.group())) > 15]


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    return [(m.start(1), len(KINDS), m.end(1)) for m in SECRET.finditer(text) if re.search("[0-9]", m.group(1))]


def _form(word: str) -> int:
    """The counter of the word's form: every digit as 9 and every run of letters
    as a, or the length alone for a long mixture such as a key."""
    form = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", word))
    if len(re.sub("9+", "9", form)) >= MIXED:
        form = f"mixed {len(word)}"
    return crc32(form.encode()) % FORMS


#: In the place of a form: labels of neighbours, and of two alike words.
CHAIN, SKIP = -1, -2


def _words(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int, bool]]:
    """(start, end, word, label by the patterns, follows the one before) of the
    words with a digit or an at sign."""
    out, i, last = [], 0, -2
    for m in WORD.finditer(text):
        word = m.group()
        if "@" not in word and not re.search("[0-9]", word):
            continue
        start = m.start() + len(word) - len(word.lstrip(EDGE))
        word = word.strip(EDGE)
        while i < len(spans) and spans[i][2] <= start:
            i += 1
        label = next((k + 1 for s, k, e in spans[i:i + len(ALL_KINDS)] if s < start + len(word) and e > start), 0)
        out.append((start, start + len(word), word, label, m.start() == last + 1))
        last = m.end()
    return out


def _edges(words: list[tuple]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbouring words, and each word with the next one of the same letters
    and digits (numbers: of the same last seven digits)."""
    chain = [(i - 1, i) for i, w in enumerate(words) if w[4] and i]
    skip, seen = [], {}
    for i, w in enumerate(words):
        key = re.sub(r"[\W_]", "", w[2].lower())
        key = key[-7:] if key.isdigit() else key
        if len(key) >= 4:
            if key in seen:
                skip.append((seen[key], i))
            seen[key] = i
    return chain, skip


def _marked(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Rows and texts that can hold personal data."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
    return rows, texts.take(pa.array(rows)).to_pylist()


def potentials(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log potentials, counted over all documents: of labels per counter of
    forms, of two neighbours' labels, and of the labels of two alike words."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        seen: dict[tuple[int, int, int], int] = {}
        for text in _marked(batch.column("text"))[1]:
            words = _words(text, sorted(base_spans(text) + secret_spans(text)))
            chain, skip = _edges(words)
            unclear = unclear_spans(text)
            told = [w[3] > 0 or not any(s <= w[0] < e for s, e in unclear) for w in words] if unclear else [True] * len(words)
            for key in [(_form(w[2]), w[3], 0) for w, clear in zip(words, told) if clear] + \
                    [(name, words[i][3], words[j][3]) for name, edges in ((CHAIN, chain), (SKIP, skip))
                     for i, j in edges if told[i] and told[j]]:
                seen[key] = seen.get(key, 0) + 1
        form, a, b = zip(*seen) if seen else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(form, pa.int32()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                           pa.array(list(seen.values()), pa.int64())], ["form", "a", "b", "n"])

    # At most FORMS * LABELS rows and those of two small squares.
    got = (map_batches(docs.select("text"), count, "form int, a int, b int, n long")
           .groupBy("form", "a", "b").agg(F.sum("n").alias("n")).toArrow())
    form, a, b, n = (got.column(c).to_numpy() for c in ("form", "a", "b", "n"))

    def ratio(which: int, start: np.ndarray) -> np.ndarray:
        """How much more often two labels meet than by chance. Labels that are
        seldom in a pair prove little, so theirs stays near 1."""
        p = start.copy()
        np.add.at(p, (a[form == which], b[form == which]), n[form == which])
        left, right = p.sum(axis=1, keepdims=True), p.sum(axis=0, keepdims=True)
        chance, open_ = left * right / max(p.sum(), 1e-9), OPEN_PAIRS * np.minimum(left, right) + 1e-3
        return np.log((p + open_) / (chance + open_))

    own = np.zeros((FORMS, LABELS))
    np.add.at(own, (form[form >= 0], a[form >= 0]), n[form >= 0])
    total = own.sum(axis=1, keepdims=True)
    share = own / np.maximum(total, 1) + OPEN
    unseen = np.array([0.99] + [0.01 / len(ALL_KINDS)] * len(ALL_KINDS))
    chain = ratio(CHAIN, np.zeros((LABELS, LABELS)))
    kind = np.arange(LABELS)
    # Patterns lose numbers that touch another kind, so the counts of such neighbours say nothing.
    chain[(kind[:, None] != kind) & (kind[:, None] > 0) & (kind > 0)] = 0
    return (np.log(np.where(total > 0, share / share.sum(axis=1, keepdims=True), unseen)), chain,
            ratio(SKIP, np.eye(LABELS)))


def beliefs(own: np.ndarray, edges: np.ndarray, pair: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Label probabilities by loopy message passing. ``own`` has a row of log
    potentials per word, ``edges`` two words each, ``pair`` a matrix per edge."""
    source, target = np.concatenate((edges, edges[:, ::-1])).T.reshape(2, -1)
    pair = np.concatenate((pair, pair.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(edges))
    message = np.zeros((len(source), own.shape[1]))
    for _ in range(rounds):
        total = own.copy()
        np.add.at(total, target, message)
        new = np.logaddexp.reduce((total[source] - message[back])[:, :, None] + pair, axis=1)
        message = (message + new - np.logaddexp.reduce(new, axis=1, keepdims=True)) / 2
    total = own.copy()
    np.add.at(total, target, message)
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def join_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{ALL_KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base (the pattern matches) and spans (those, credentials and what
    the field adds) for every row, both as kind:start:end, in characters, by start.

    A null or empty text has no spans. Pattern matches always stay; the field
    marks further words only where no match lies and only what passes the check
    of its kind, such as a card's check digit. Rows count one by one, other
    columns are ignored, and the time grows in proportion to a text's length.
    """
    forms, chain_pair, skip_pair = potentials(docs)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        base, every = [""] * len(batch), [""] * len(batch)
        words, owner, chain, skip, spans, texts = [], [], [], [], {}, {}
        for row, text in zip(*_marked(batch.column("text"))):
            texts[row], found = text, base_spans(text)
            base[row] = join_spans(found)
            spans[row] = sorted(found + [s for s in secret_spans(text)
                                         if not any(f[0] < s[2] and s[0] < f[2] for f in found)])
            mine = _words(text, spans[row])
            for edges, more in zip((chain, skip), _edges(mine)):
                edges += [(i + len(words), j + len(words)) for i, j in more]
            words += mine
            owner += [row] * len(mine)
        if words:
            own = forms[[_form(w[2]) for w in words]]
            known = np.array([w[3] for w in words])
            own[known > 0] = -20.0
            own[known > 0, known[known > 0]] = 0.0
            edges = np.array(chain + skip, np.int64).reshape(-1, 2)
            pair = np.concatenate((np.repeat(chain_pair[None], len(chain), 0), np.repeat(skip_pair[None], len(skip), 0)))
            chance = beliefs(own, edges, pair)
            label = chance.argmax(axis=1)
            added = (known == 0) & (label > 0) & (chance.max(axis=1) >= SURE)
            runs: list[list[int]] = []  # row, start, label, end, last word
            for i in np.flatnonzero(added).tolist():
                start, end, _, _, follows = words[i]
                if follows and runs and runs[-1][4] == i - 1 and runs[-1][::2][:2] == [owner[i], label[i]]:
                    runs[-1][3:] = end, i
                else:
                    runs.append([owner[i], start, int(label[i]), end, i])
            for row, start, k, end, _ in runs:
                if holds(ALL_KINDS[k - 1], texts[row][start:end]):
                    spans[row].append((start, k - 1, end))
        for row, found in spans.items():
            every[row] = join_spans(found)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base), pa.array(every)],
                                          ["doc_id", "base", "spans"])

    return map_batches(docs.select("doc_id", "text"), find,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base string, spans string")
