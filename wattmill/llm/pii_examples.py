"""Labelled training sentences for the default PII model. All names, numbers and addresses here are synthetic."""

import random
import re
from collections.abc import Iterator

from wattmill.llm.pii_features import GIVEN_NAMES, MONTHS, STREET_SUFFIXES, STREET_TYPES

# Pairs of (preceding cues, entity formats) for each PII type. "#" is a digit, "%" a hex digit, and a placeholder in
# braces a word of that class. The None key holds hard negatives: text that resembles PII but is not.
TEMPLATES = {
    "person": [
        (("", "", "by", "with", "von", "avec", "con"), ("{Given} {Name}",)),
        (
            (
                "Mr.",
                "Mrs.",
                "Ms.",
                "Dr.",
                "Prof.",
                "Herr",
                "Frau",
                "Madame",
                "Sr.",
                "Sra.",
            ),
            ("{Name}", "{Given} {Name}"),
        ),
        (
            ("my name is", "Name:", "signed by", "ich heiße", "me llamo", "Dr."),
            ("{Name} {Name}", "{Given} {Name}"),
        ),
        (
            ("my name is", "Name:", "NAME:", "nom:", "signed by"),
            ("{NAME} {NAME}", "{GIVEN} {NAME}", "{Name} {NAME}"),
        ),
    ],
    "address": [
        (
            ("", "lives at", "address:", "ship to"),
            ("### {Name} {Street}", "## {Name} {Street}", "#### {Name} {Street}"),
        ),
        (
            ("", "wohnt in der", "adresse:"),
            ("{Strasse} ##", "{Strasse} #", "## rue {Name}", "Calle {Name} ##"),
        ),
    ],
    "telephone": [
        (
            ("", "", "call", "phone:"),
            ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        ),
        (
            ("call", "phone:", "tel.", "mobile", "Telefon", "call me on"),
            ("###-####", "##########", "0#### ######"),
        ),
    ],
    "account": [
        (
            ("", "", "", "card", "card number"),
            ("################", "#### #### #### ####", "####-####-####-####"),
        ),
        (
            ("", "IBAN", "IBAN:"),
            ("DE## #### #### #### #### ##", "DE####################"),
        ),
        (
            ("account number", "account no.", "Konto", "compte"),
            ("########", "##########", "#########"),
        ),
    ],
    "national_id": [
        (("", "SSN", "SSN:", "social security number"), ("###-##-####",)),
        (
            ("SSN", "passport no.", "passport", "DNI", "tax id"),
            ("#########", "C########", "########Z"),
        ),
    ],
    "birth_date": [
        (
            (
                "born",
                "born on",
                "date of birth:",
                "DOB",
                "geboren am",
                "né le",
                "nacido el",
            ),
            (
                "19##-0#-1#",
                "0#/1#/19##",
                "1#.0#.19##",
                "1# {Month} 19##",
                "# {Month} 19##",
                "{Month} #, 19##",
            ),
        )
    ],
    "mailbox": [
        (
            ("", "write to", "mail:"),
            (
                "{word} at {word} dot com",
                "{word} at {word} dot org",
                "{word} @ {word} . net",
            ),
        )
    ],
    "ipv6": [
        (
            ("", "from", "client"),
            ("2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%", "2001:db8::%%%%:%%%%"),
        )
    ],
    None: [
        (
            ("version", "Version", "release", "v", "section", "page", "Figure"),
            ("#.#", "#", "#.#.#", "#.##.#", "##"),
        ),
        (
            ("order", "invoice", "tracking number", "ISBN", "serial"),
            ("################", "##########", "#########"),
        ),
        (
            ("", "on", "published", "updated", "am"),
            ("20##-0#-1#", "0#/1#/20##", "1#.0#.20##", "1# {Month} 20##"),
        ),
        (
            ("", "on", "since"),
            ("{Month} #, 20##", "19##-20##", "1#:0#", "1#:0#:0#", "##-##", "###-####"),
        ),
        (
            ("", "", "about", "$"),
            (
                "#",
                "##",
                "###",
                "####",
                "#####",
                "########",
                "#,###,###",
                "##.##",
                "## {Name}",
            ),
        ),
        (
            ("token =", "commit", "key:", ""),
            ('"' + "%" * 40 + '"', "%" * 32, "%" * 8, "CC BY-NC #.#"),
        ),
        (
            ("", "", "the", "under the", "in"),
            ("{Name} {Name}", "{Name} {Name} {Name}", "{Name} {Name}, {Name} #.#"),
        ),
        (("", ".", ","), ("{Name} {Name}", "{Name} {Name}.", "@{word}", "{Name} ##")),
        (
            ("", "the"),
            (
                "{Name} {Street}",
                "{Street} {Street} {Street} {Street}",
                "{Name} " * 8 + "{Street}",
            ),
        ),
        (
            ("", "", "the", "THE", "is"),
            ("{NAME} {NAME}", "{NAME} {NAME} {NAME} {NAME}", "{Name} {NAME}"),
        ),
        (
            ("the name", "the name of", "its name is", "name:", "named"),
            ("{word}", "{word} {word}"),
        ),
    ],
}

_SYLLABLES = (
    "an ber ci do en fa ger ha in jo ka le mon ne or pa ri sch ten ul ver wa".split()
)
_COMMON_WORDS = "the of and to in is was for on at by with a der die und von am de la le et que el en con".split()
_PUNCTUATION = ("", "", "", "", "", "", ",", ".", "!!", "***")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield sentences with their (kind, start, end) spans. About 40% are hard negatives with no spans."""
    rng = random.Random(seed)
    kinds = [kind for kind, groups in TEMPLATES.items() if kind for _ in groups]

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    def generate_filler() -> list[str]:
        words = [
            rng.choice((generate_word(), rng.choice(_COMMON_WORDS)))
            for _ in range(rng.randint(0, 4))
        ]
        return [
            (text.title() if rng.random() < 0.05 else text) + rng.choice(_PUNCTUATION)
            for text in words
        ]

    generators = {
        "#": lambda: rng.choice("0123456789"),
        "%": lambda: rng.choice("0123456789abcdef"),
        "{word}": generate_word,
        "{Name}": lambda: generate_word().title(),
        "{NAME}": lambda: generate_word().upper(),
        "{Given}": lambda: rng.choice(GIVEN_NAMES),
        "{GIVEN}": lambda: rng.choice(GIVEN_NAMES).upper(),
        "{Month}": lambda: rng.choice(MONTHS),
        "{Street}": lambda: rng.choice(STREET_TYPES),
        "{Strasse}": lambda: generate_word().title() + rng.choice(STREET_SUFFIXES),
    }
    for _ in range(count):
        kind = None if rng.random() < 0.4 else rng.choice(kinds)
        cues, formats = rng.choice(TEMPLATES[kind])
        entity = re.sub(
            r"[#%]|\{\w+\}", lambda match: generators[match[0]](), rng.choice(formats)
        )
        prefix = "".join(
            f"{text} " for text in (*generate_filler(), rng.choice(cues)) if text
        )
        sentence = " ".join(
            [prefix + entity + rng.choice(_PUNCTUATION), *generate_filler()]
        )
        yield sentence, [(kind, len(prefix), len(prefix) + len(entity))] if kind else []
