"""Generate labelled training examples for PII the patterns miss: names, local phone numbers and mistyped card numbers.

Each sentence is a cue phrase followed by a value, surrounded by random words. All names, addresses and numbers are
randomly generated.
"""

import random
import re
import string

from tieout.llm.pii.patterns import KINDS, Span, luhn_sum

type Example = tuple[str, list[Span]]

# Cue phrases that signal each kind of PII, followed by neutral cues that carry no signal.
_CUES = {
    "name": [
        *(
            "Dr.",
            "Prof.",
            "Mr.",
            "Mrs.",
            "Ms.",
            "Herr",
            "Frau",
            "Monsieur",
            "Madame",
            "señor",
            "señora",
            "Dear",
        ),
        *(
            "my name is",
            "Name:",
            "please contact",
            "signed by",
            "regards,",
            "Sincerely,",
        ),
    ],
    "phone": ["call", "call us on", "Phone:", "Tel.", "Fax:", "mobile is"],
    "card": ["card", "Card:", "card number", "card is"],
}
_NEUTRAL_CUES = (
    [""] * 10
    + "is is by by on us number the in of at from about and to was told order dear. No. Yes,".split()
)

# Each # in these formats is replaced with a random digit.
_PHONE_FORMATS = [
    "###-###-####",
    "(###) ###-####",
    "###-####",
    "0## #### ####",
    "0### ######",
    "+## ## #### ####",
]
_NUMBER_FORMATS = "## ### #### ##### ####### ########## ###,### ###.## #.#.# ####-#### ####-##-## ##.##.####".split()


def generate_starter_examples(count: int) -> list[Example]:
    return [_ExampleGenerator(random.Random(seed)).example() for seed in range(count)]


class _ExampleGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._draw = rng

    def example(self) -> Example:
        statements = [*self._person(), *self._personal_number(), *self._harmless()]
        self._draw.shuffle(statements)
        text, spans = "", []
        for cue, value, kind in statements:
            prefix = f"{self._words(0, 3)} {cue}".strip()
            text += prefix and f"{prefix[0].upper()}{prefix[1:]} "
            if kind:
                spans.append(Span(len(text), KINDS.index(kind), len(text) + len(value)))
            text += value + self._draw.choice(
                ["", "", f" {self._words(1, 2)}", f", {self._words(1, 2)}"]
            )
            text += self._draw.choice([". ", ". ", ".\n", "\n", "!! ", " | "])
        return text, spans

    def _person(self) -> list[tuple]:
        """Generate a name introduced by a cue or an email address, plus optional mentions with neutral cues."""
        name = self._words(1, 2).title()
        email = f"{name.replace(' ', '.')}@{self._words(1, 1)}.example".lower()
        introduction = (
            self._plain(email, "email")
            if self._draw.random() < 0.12
            else self._announced(name, "name")
        )
        mentions = (
            self._draw.choice([name, *name.split()])
            for _ in range(self._draw.choice([0, 1, 1, 2, 3]))
        )
        return [introduction, *(self._plain(mention, "name") for mention in mentions)]

    def _personal_number(self) -> list[tuple]:
        kind = self._draw.choice(["phone", "phone", "card", "ip"])
        if kind == "ip":
            return [
                self._plain(
                    ".".join(str(self._draw.randrange(256)) for _ in range(4)), kind
                )
            ]
        number = (
            self._digits(*_PHONE_FORMATS)
            if kind == "phone"
            else self._card_like(self._draw.randrange(2))
        )
        return [self._announced(number, kind), self._plain(number, kind)][
            : self._draw.randint(1, 2)
        ]

    def _harmless(self) -> list[tuple]:
        """Generate hard negatives that resemble PII: repeated proper nouns, lists, headings and long numbers."""
        nouns = [self._words(1, 3).title()] * self._draw.choice([1, 1, 2, 3, 4])
        words = self._draw.choices(
            [*self._words(9, 9).split(), *filter(None, _NEUTRAL_CUES)],
            k=self._draw.randint(4, 14),
        )
        heading = self._draw.choice([" ", " ", ", "]).join(words)
        heading = self._draw.choice([heading.title(), heading.title(), heading.upper()])
        distractors = self._draw.sample(
            [heading, self._card_like(1), self._words(1, 2).title()], 2
        )
        return [
            self._plain(value)
            for value in (*nouns, *distractors, self._digits(*_NUMBER_FORMATS))
        ]

    def _announced(self, value: str, kind: str) -> tuple:
        return self._draw.choice(_CUES[kind]), value, kind

    def _plain(self, value: str, kind: str | None = None) -> tuple:
        return self._draw.choice(_NEUTRAL_CUES), value, kind

    def _card_like(self, check_digit_offset: int) -> str:
        payload = self._digits("#" * 15)
        number = payload + str((check_digit_offset - luhn_sum(payload + "0")) % 10)
        return self._draw.choice(["", "", " ", "-"]).join(re.findall("....", number))

    def _digits(self, *formats: str) -> str:
        return re.sub(
            "#", lambda _: self._draw.choice(string.digits), self._draw.choice(formats)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = [
            self._draw.randint(3, 10)
            for _ in range(self._draw.randint(min_words, max_words))
        ]
        return " ".join(
            "".join(self._draw.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )
