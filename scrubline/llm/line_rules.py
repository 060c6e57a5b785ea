"""Clean documents line by line, then drop those that lost too much.

Lines of symbols, menus, shouting and boilerplate fail. All are judged alone,
except menus with one entry a line: those are runs of short lines without
closing punctuation. A document is rejected when the lines that pass hold too small a share
of its text, or when the whole text is too short or repeats itself.

Defined results: a NULL text counts as empty; an empty text has no words and is
rejected. Repeated rows get equal results. Other columns are left alone,
whatever their names, except one called like the result.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture: consent banners, share bars, script notices, legal and licence lines.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "subscribe to",
    "sign up for", "log in to", "share this", "share on", "read more", "click here", "lorem ipsum", "licensed under the",
    "©",
)
#: Words that prose has too, each with what else makes a line page furniture.
SECOND_SIGNS = {
    "cookie": (
        "we use", "uses cookies", "use of cookies", "this site", "our site", "this website", "our website", "your browser",
        "your experience", "accept", "consent", "by continuing", "policy", "preferences", "settings",
    ),
    "javascript": (
        "your browser", "please enable", "must enable", "enable javascript", "javascript enabled", "not enabled", "disabled",
        "site requires", "page requires", "is required to",
    ),
}
#: A notice names a year or an owner after the word, or ends with the year.
COPYRIGHT = re.compile(r"\bcopyright (?:\(c\)|by |(?:19|20)\d\d)|^\W*copyright .*(?:19|20)\d\d\W?$")
#: Menu entries have few words and no closing punctuation; so many in a row are a menu.
ENTRY_WORDS, ENTRY_CHARS, MENU_LINES = 4, 40, 5
CLOSING = tuple(".!?:;,…)]}({\"'”’»。！？：；，、")
#: Words of the repeated passages looked for inside one document.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Share of a document's characters that must survive the line rules.
MIN_KEPT_SHARE = 0.5
#: Texts that are judged before their results are packed.
TEXTS = 500
RESULT = (
    "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)


def line_passes(line: str) -> bool:
    """Whether a line reads as prose rather than symbols, a menu, shouting or page furniture."""
    words = len(line.split())
    symbols = sum(map(line.count, SYMBOLS))
    if 5 * symbols > words and symbols > 1:
        return False
    if words >= 4 and (line.isupper() or 4 * (line.count("!") + line.count("{")) > words):
        return False
    if words >= 30:
        return True
    lowered = line.lower()
    if any(phrase in lowered for phrase in BOILERPLATE) or ("copyright" in lowered and COPYRIGHT.search(lowered)):
        return False
    return not any(word in lowered and any(sign in lowered for sign in signs) for word, signs in SECOND_SIGNS.items())


def menu_lines(lines: list[str]) -> set[int]:
    """Places of lines in runs of menu entries; blank lines do not end a run, and amounts or numbers do not start an entry."""
    found: set[int] = set()
    run: list[int] = []
    for place, line in enumerate([*lines, "."]):
        # Most lines are too long even with much white space around them.
        entry = line.strip() if len(line) <= 4 * ENTRY_CHARS else "."
        if not entry:
            continue
        if len(entry) <= ENTRY_CHARS and not entry.endswith(CLOSING) and not entry[0].isdigit() and len(entry.split()) <= ENTRY_WORDS:
            run.append(place)
            continue
        if len(run) >= MENU_LINES:
            found.update(run)
        run = []
    return found


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the list holds more than once."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(starts, np.uint64)
    for k in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + starts]
    in_order = np.sort(keys)
    if not (in_order[1:] == in_order[:-1]).any():
        return 0
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(starts, bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:starts] += repeated
    edges[window : window + starts] -= repeated
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _judge(text: str | None) -> tuple:
    text = text or ""
    # Bytes split at ASCII white space only, as words are defined.
    words = text.encode().split()
    n_words, word_chars = len(words), len(text) - sum(map(text.count, WHITE))
    seen: set[str] = set()
    passing, repeats = [], 0
    lines = text.split("\n")
    menus = menu_lines(lines)
    for place, line in enumerate(lines):
        if line.strip(WHITE):
            if line in seen:
                repeats += 1
                continue
            seen.add(line)
            if place in menus or not line_passes(line):
                continue
        passing.append(line)
    cleaned = "\n".join(passing)
    repeated = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    kept = not failed and len(cleaned) >= MIN_KEPT_SHARE * len(text)
    return cleaned, n_words, word_chars, sum(map(text.count, SYMBOLS)), repeats, repeated, failed, kept


def _judge_all(texts: pa.Array) -> pa.Array:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in RESULT.split(", "))]
    parts = []
    # A few texts at a time, as they take several times their room in Python.
    for first in range(0, max(len(texts), 1), TEXTS):
        judged = [_judge(text.as_py()) for text in texts[first : first + TEXTS]]
        columns = [pa.array([row[k] for row in judged], kind) for k, (_, kind) in enumerate(fields)]
        parts.append(pa.StructArray.from_arrays(columns, [name for name, _ in fields]))
    return pa.concat_arrays(parts)


def judge_lines(docs: DataFrame, text_col: str = "text", result: str = "line_rules") -> DataFrame:
    """``docs`` with a struct column ``result``: the surviving text, the counts and the verdict ``kept``."""
    # Called nondeterministic so that a filter on the result does not judge every text a second time.
    judge = F.arrow_udf(_judge_all, RESULT).asNondeterministic()
    return docs.withColumn(result, judge(F.col(text_col)))
