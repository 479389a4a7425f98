"""Candidate segment generation and segment-level feature extraction for PII detection."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import regex

from wattmill.llm.span_crf import Segment

MAX_TOKENS = 15
# An entity begins at most this many tokens before a trigger, and ends at most this many after one.
MAX_LEAD, MAX_TAIL = 4, 3

# Small gazetteers in English, German, French and Spanish.
GIVEN_NAMES = (
    "Ahmed Alice Anna Antoine Camille Carlos Carmen Daniel David Elena Elizabeth Emily Emma Fatima Hans Isabel James"
    " Jane Javier Jean Jennifer John José Juan Julia Katrin Klaus Laura Linda Lucía Lukas Maria Marie Mary Michael"
    " Miguel Mohammed Olivia Paul Peter Pierre Priya Robert Sarah Sophie Stefan Susan Thomas William Yuki"
).split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Sr Sra Señor Señora".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court rue avenue Calle Avenida".split()
STREET_SUFFIXES = ("straße", "strasse", "weg", "platz", "gasse", "allee")
MONTHS = "January February March April May June July August September October November December".split()

# Cue words that precede a name. After a cue, the name may be in any letter case or in a caseless script.
NAME_CUES = (
    "name named surname vorname nachname heiße nom prénom appelle nombre apellido llamo"
    " имя фамилия зовут όνομα λένε ονομάζομαι 氏名 名前 姓名"
).split()

# Every entity must contain a trigger: a digit, an at sign, two title-case or uppercase words, a name after a title or
# a cue, or a spelled-out domain. The pattern is used by both `regex` and Arrow, whose \b is ASCII-only.
TRIGGER_PATTERN = "|".join(
    (
        r"[0-9@]",
        r"[\p{Lu}\p{Lt}](?:[\p{Ll}\p{M}]+|\p{M}*\p{Lu}) [\p{Lu}\p{Lt}]",
        rf"\b(?:{'|'.join(TITLES)})\.? [\p{{Lu}}\p{{Lt}}\p{{Lo}}]",
        rf"(?:^|\P{{L}})(?i:{'|'.join(NAME_CUES)})(?i: (?:is|ist|est|es|είναι))?[ \t:：=\x22']+\p{{L}}",
        r"[ (\[]dot[)\]]? (?:com|org|net|edu)\b",
    )
)

_WORD_CLASSES = {
    word.lower(): word_class
    for word_class, words in (
        ("Given", GIVEN_NAMES),
        ("Title", TITLES),
        ("Street", STREET_TYPES),
        ("Month", MONTHS),
        ("Cue", NAME_CUES),
    )
    for word in words
} | {"at": "at", "dot": "dot"}
_TRIGGER_REGEX = regex.compile(TRIGGER_PATTERN)
_TOKEN_REGEX = regex.compile(r"[\p{L}\p{N}_][\p{L}\p{N}\p{M}_]*|\S")
_COMBINING_MARK_REGEX = regex.compile(r"\p{M}")
_HEX_GROUP_REGEX = re.compile(r"[0-9a-f]{1,4}")
_BOUNDARY_TOKEN = "|"


def passes_luhn(digits: str) -> bool:
    """Return whether the digits have a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def generate_candidate_segments(
    line: str, excluded_spans: Sequence[tuple[int, int]] = ()
) -> Iterator[Segment]:
    """Yield segments of at most `MAX_TOKENS` tokens that contain a trigger and do not overlap ``excluded_spans``."""
    tokens = list(_TOKEN_REGEX.finditer(line))
    starts = [token.start() for token in tokens]
    ends = [token.end() for token in tokens]
    triggers = {
        bisect_right(starts, match.end() - 1) - 1
        for match in _TRIGGER_REGEX.finditer(line, overlapped=True)
    }
    excluded = {
        i
        for start, end in excluded_spans
        for i in range(bisect_right(ends, start), bisect_right(starts, end - 1))
    }
    triggers -= excluded
    if not triggers:
        return
    words = [token[0].lower() for token in tokens] + [_BOUNDARY_TOKEN] * 4
    shapes = [_get_token_shape(token[0]) for token in tokens] + [_BOUNDARY_TOKEN]
    separators = [
        " " if start > end else ""
        for start, end in zip([*starts, len(line) + 1], [-1, *ends], strict=True)
    ]

    for first in sorted(
        {
            i
            for trigger in triggers
            for i in range(max(trigger - MAX_LEAD, 0), trigger + 1)
        }
    ):
        if not (words[first][0].isalnum() or words[first] in "(+"):
            continue
        prev_word = words[first - 2] if words[first - 1] in ".:" else words[first - 1]
        start_features = [
            f"first={shapes[first]}",
            f"left={shapes[first - 1]}{separators[first]}",
            f"lead={_WORD_CLASSES.get(prev_word, prev_word)}",
            f"lead={_WORD_CLASSES.get(prev_word, prev_word)} {shapes[first][0]}",
            *(
                f"cue={word}"
                for word in sorted({words[first - offset] for offset in range(1, 5)})
                if word.isalpha()
            ),
        ]
        shape, n_digits, last_trigger = "", 0, None
        for last in range(first, min(first + MAX_TOKENS, len(tokens))):
            last_trigger = last if last in triggers else last_trigger
            if last in excluded or (
                last_trigger is not None and last > last_trigger + MAX_TAIL
            ):
                break
            shape += separators[last] * (last > first) + shapes[last]
            n_digits += len(words[last]) * words[last].isdecimal()
            if last_trigger is not None and words[last][0].isalnum():
                segment_features = [
                    f"numeric={n_digits > 0}",
                    f"shape={shape}",
                    f"size={last - first},{min(n_digits, 20)}",
                    f"last={shapes[last]}",
                    f"right={separators[last + 1]}{shapes[last + 1]}",
                    *(
                        f"holds={token_shape}"
                        for token_shape in sorted(set(shapes[first : last + 1]))
                    ),
                ]
                yield Segment(
                    starts[first], ends[last], start_features + segment_features
                )


def _get_token_shape(token: str) -> str:
    if not token.isascii():
        token = _COMBINING_MARK_REGEX.sub("", token) or token
    if token.isdecimal():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        if token.istitle() and token.endswith(STREET_SUFFIXES):
            return "Strasse"
        return _WORD_CLASSES.get(token.lower()) or (
            "Aa" if token.istitle() else "AA" if token.isupper() else "a"
        )
    if len(token) == 1:
        return token
    if _HEX_GROUP_REGEX.fullmatch(token):
        return "hex"
    return f"{'AA' if token[:2].isupper() else 'a'}0x{min(len(token) // 8, 4)}"
