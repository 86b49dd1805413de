"""Generate synthetic training data for the PII tagger when a corpus has no annotations. No real PII is used.

Each text consists of filler pseudowords with entities inserted. An entity is introduced once, by a context cue or as
the local part of an email address, and may also be mentioned without a cue. Hard negatives, which resemble PII but
are not, are inserted as well.
"""

import random
import string
from collections.abc import Iterator

from smelthouse.llm.pii_graph import CUES, KEY_PREFIXES, LINKING_WORDS
from smelthouse.llm.pii_patterns import Span
from smelthouse.llm.words import COMMON_WORDS

Example = tuple[str, list[Span]]

# A phrase is a list of (text, PII kind) segments. The kind is None for unlabelled text.
_Phrase = list[tuple[str, str | None]]

_ALL_CUES = [cue for cues in CUES.values() for cue in cues]
_UNABBREVIATED_CUES = [cue for cue in _ALL_CUES if cue not in CUES["title"]]


def generate_synthetic_examples(count: int = 1000, seed: int = 0) -> list[Example]:
    """Generate `count` texts annotated with PII spans. The output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator(random.Random):
    def example(self) -> Example:
        factories = (
            self.person,
            self.person,
            self.login,
            self.mailbox,
            self.secret,
            self.bare_secret,
            self.identifier,
        )
        phrases = [
            phrase
            for factory in self.choices(factories, k=self.randint(0, 3))
            for phrase in factory()
        ]
        phrases += [
            [(hard_negative, None)]
            for _ in range(self.randint(1, 4))
            for hard_negative in self.decoys()
        ]
        self.shuffle(phrases)
        text, spans = self.choice(["", self.prose()]), []
        for phrase in phrases:
            for segment, kind in phrase:
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(segment)))
                text += segment
            text += self.choice(
                [
                    " ",
                    ", ",
                    f". {self.word().capitalize()} ",
                    f"\n{self.word().capitalize()} ",
                ]
            )
            text += self.prose()
        return text, spans

    def word(self) -> str:
        syllables = (
            self.choice("bcdfghklmnprstvwz") + self.choice("aaeeiioouéü")
            for _ in range(self.randint(1, 5))
        )
        return "".join(syllables) + self.choice(["", "n", "r", "st"])

    def prose(self) -> str:
        words = (
            self.choice([self.word(), self.choice(COMMON_WORDS)])
            for _ in range(self.randint(2, 6))
        )
        return " ".join(words) + self.choice([" ", " ", ", ", ". ", ".\n"])

    def filled(self, template: str) -> str:
        return "".join(
            self.choice(string.digits) if character == "9" else character
            for character in template
        )

    def characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def label(self, kind: str) -> str:
        """Return a random cue and separator to precede a value in a form field, config entry or sentence."""
        cue = self.choice([str.lower, str.capitalize])(self.choice(CUES[kind]))
        return cue + self.choice(
            [": ", ": ", "=", " = ", ' = "', '": "', f" {self.choice(LINKING_WORDS)} "]
        )

    def mentions(self, variants: list[str], kind: str) -> Iterator[_Phrase]:
        return (
            [(self.choice(variants), kind)]
            for _ in range(self.choice([0, 0, 1, 1, 2, 3, 8]))
        )

    def person(self) -> Iterator[_Phrase]:
        parts = [
            (self.word() + self.word()[:2]).capitalize()
            for _ in range(self.choice([1, 2, 2]))
        ]
        if self.random() < 0.1:
            parts[-1] += "-" + self.word().capitalize()
        title = self.choice(CUES["title"]).capitalize() + self.choice([" ", ". "])
        greeting = self.choice(CUES["greeting"]).capitalize() + self.choice(
            [" ", " ", ", ", ",\n"]
        )
        yield [
            (self.choice([title, title, greeting, self.label("role")]), None),
            (" ".join(parts), "name"),
        ]
        yield from self.mentions(
            [*parts, *parts, " ".join(parts), parts[-1].encode().upper().decode()],
            "name",
        )

    def account(self) -> str:
        parts = [self.characters(string.ascii_lowercase, 3, 8) for _ in range(2)]
        return parts[0] + self.choice(
            ["", "_" + parts[1], "." + parts[1], self.filled("99"), self.filled(".99")]
        )

    def login(self) -> Iterator[_Phrase]:
        handle = self.account()
        yield [
            (self.choice(CUES["login"]) + self.choice([": ", "=", ' = "']), None),
            (handle, "handle"),
        ]
        yield from self.mentions([handle, handle, handle.capitalize()], "handle")

    def mailbox(self) -> Iterator[_Phrase]:
        handle = self.account()
        yield [
            (handle, "handle"),
            (f"@{self.account().replace('_', '-')}.example", None),
        ]
        yield from self.mentions(
            [handle, handle, handle.capitalize(), handle.replace(".", "_")], "handle"
        )

    def secret(self) -> Iterator[_Phrase]:
        alphabet = self.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        value = self.choice(
            [
                self.characters(alphabet, 8, 44),
                self.characters(alphabet, 8, 44),
                self.word() + "42",
            ]
        )
        cue = self.label("secret")
        if self.random() < 0.15:
            value = self.word() + self.word()
            cue = self.choice(CUES["secret"]) + self.choice([": ", "="])
        yield [(cue, None), (value, "secret")]
        yield from self.mentions([value], "secret")

    def bare_secret(self) -> Iterator[_Phrase]:
        alphabet = self.choice(
            [string.ascii_uppercase + "234567", string.ascii_letters + string.digits]
        )
        yield [
            (
                self.choice(KEY_PREFIXES)
                + self.characters(alphabet, 16, self.choice([16, 36])),
                "secret",
            )
        ]

    def identifier(self) -> Iterator[_Phrase]:
        value = self.filled(
            self.choice(
                [
                    "999-99-9999",
                    "999-999-9999",
                    "999.999.9999",
                    "999999999",
                    "X99999999",
                ]
            )
        )
        formatted = self.choice(
            [
                value,
                value,
                self.filled("0999 ") + value,
                self.filled("DE99 9999 ") + value,
            ]
        )
        cue = self.choice(
            [
                self.label("number"),
                self.choice(CUES["number"]) + self.choice([" ", ". "]),
            ]
        )
        yield [(cue, None), (formatted, "number")]
        yield from self.mentions([value, value.replace("-", "")], "number")

    def decoys(self) -> list[str]:
        """Return one or more copies of a hard negative: a string that resembles PII but is not."""
        words = [self.word() for _ in range(self.randint(1, 3))]
        hard_negative = self.choice(
            [
                " ".join(words).title(),
                " ".join(words).upper(),
                self.choice(".-_").join(words),
                self.choice([str.capitalize, str.upper])(
                    self.choice([".", "-", ""]).join(words)
                ),
                self.filled(
                    self.choice(
                        [
                            "9",
                            "99",
                            "1999",
                            "9.9",
                            "9.9.9",
                            "2099-09-19",
                            "999999",
                            "v9.99",
                            "99th",
                        ]
                    )
                ),
                self.filled(
                    self.choice(
                        ["999-9999", "9999999999999999", "999.999.999", "A9", "x99"]
                    )
                ),
                self.characters("0123456789abcdef", 7, 40),
                self.account(),
                f"{self.choice(_ALL_CUES)} {self.choice([words[0], self.choice(COMMON_WORDS)])} {words[-1]}",
                f"{self.choice(_ALL_CUES)} {self.choice(LINKING_WORDS)} {words[0]}",
                self.choice(_UNABBREVIATED_CUES)
                + self.choice([". ", "! ", ".\n"])
                + words[0].title(),
                f"{words[0]}: {words[-1].title()}",
            ]
        )
        return [hard_negative] * self.choice([1, 1, 1, 2, 3, 8])
