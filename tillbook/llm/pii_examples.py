"""Generate a small training set to bootstrap a PII model when no labelled data is available.

All names, numbers and credentials are synthetic. Each example is a templated phrase surrounded by random filler.
Negative examples teach the model that capitalisation, numbers and cue words alone do not indicate PII.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.crf import Span

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Templates with one {kind} placeholder for a PII entity. Alternatives are written (like|this).
_PII_TEMPLATES = (
    "(Mr|Mrs|Ms|Dr|Prof)(.|) {person}",
    "(Herr|Frau|Madame|Monsieur|Señor|Señora) {person}",
    "(My name is|my name is|Name:|Author:|Signed,|Regards,|Sincerely,|Contact|written by|patient) {person}",
    "(Ich heiße|Je m'appelle|Me llamo) {person}",
    "(lives at|Address:|ship to|located at|Adresse:|) {address}",
    "(call|Call me on|Phone:|phone|Tel.|tel:|mobile|Fax:|Telefon:||) {telephone}",
    "(write to|Email:|mail|reach me at||) {mailbox}",
    "(SSN|ssn:|account|IBAN:|card number|||) {account}",
    "(born on|born|DOB:|date of birth:|geboren am) {birth_date}",
    "(password|passwd|pwd|token|secret|api_key|apikey)(=| = |: ){secret}",
    '(password|passwd|pwd|token|secret|api_key|apikey)(=| = |: )"{secret}"',
    "(Bearer|the password is) {secret}",
    "{secret:key}",
)
_NON_PII_TEMPLATES = (
    "(Version|version|v|release|section|Fig.|CC BY-NC|ISO) (#|##).(#|##)(|.#)",
    "(in|since|by|Copyright|anno) (19|20)##",
    "(on|published|updated|until|) {date}",
    "($|€|)(#|##|###)(.##|,###|,###,###|%| km|)",
    "(page|pages|chapter|room|No.) (#|##|###)(|-##|-###)",
    "(at|from) ##:##(|:##)",
    "(#|##|###).(#|##|###).(#|##|###).(#|##|###)",
    "(order|ticket|part|model) (####|#####|######|A##|X-###)",
    "(commit|checksum|sha|) {hex}",
    "(https://|http://www.|www.){word}.(com|org|net)(|/{word}|/###)",
    "(the|under the|of|by|is|) {Word} {Word}(| {Word}| {Word} {Word})",
    "(the|under the|) ({WORD} |){Word} (License|Street|University|Company)",
    "(a|the|my|this) (name|token|secret|password|address|account|phone|call|contact|mail|patient) (is|of|was|) {word}",
    "{word} (at|dot|born|is) {word}",
    "{stutter}",
)

_GIVEN_NAMES = "Alice Amir Carlos Chloé Daniel Elena Fatima Hans Ingrid James John Kenji Lucía Maria Olga Priya".split()
_COMMON_WORDS = "the of and to in a is that for it as with on at by de la le el en que der die und".split()

# Output formats for each placeholder. Each # is replaced with a random digit.
_ENTITY_FORMATS = {
    "person": (
        "{given} {Word}",
        "{Word} {Word}",
        "{Word}",
        "{given} {initial}. {Word}",
        "{given} {Word}-{Word}",
    ),
    "address": (
        "(#|##|###|####) {Word}(| {Word}) (Street|Avenue|Road|Lane|Drive|Boulevard)(|, {Word} #####)",
        "(#|##) (rue|avenue) {Word}(|, ##### {Word})",
        "(Calle|Avenida) {Word} (#|##)",
    ),
    "telephone": (
        "###-###-####",
        "###.###.####",
        "{open}###{close} ###-####",
        "+# {open}###{close} ###-####",
        "+## ## #### ####",
        "0# ## ## ## ##",
        "0### #######",
    ),
    "mailbox": (
        "{word}(|.{word}|.##|_{word}|##)@{word}(|#)(|.{word}).(com|org|net|de)",
        "{word} [at] {word} [dot] (com|org|net)",
        "{word}{open}at{close}{word}.(com|org|net)",
    ),
    "account": (
        "###-##-####",
        "################",
        "#### #### #### ####",
        "DE## #### #### #### #### ##",
    ),
    "birth_date": ("{date}",),
    "date": (
        "(19|20)##-0#-1#",
        "1#/0#/(19|20)##",
        "2#.0#.19##",
        "1# (March|June|October) (19|20)##",
    ),
    "secret": ("{hex}", "{hex}", "{mixed}", "{word}(##|####)"),
    "key": ("AKIA{capitals}", "ghp_{mixed}", "sk_live_{mixed}"),
}

_CHOICE = re.compile(r"\(([^()]*)\)")
_PLACEHOLDER = re.compile(r"\{([\w:]+)\}")


def build_examples_df(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Build a DataFrame of ``text`` and ``spans`` for ``train_detector``. Union it with your own labelled rows."""
    schema = to_arrow_schema(StructType.fromDDL(f"text string, spans {SPANS_TYPE}"))
    return spark.createDataFrame(
        pa.table(
            [list(column) for column in zip(*generate_examples(num_examples, seed))],
            schema=schema,
        )
    )


def generate_examples(num_examples: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate ``num_examples`` labelled lines, about half of which contain no PII."""
    generator = _ExampleGenerator(seed)
    return [generator.line() for _ in range(num_examples)]


class _ExampleGenerator(random.Random):
    def line(self) -> tuple[str, list[Span]]:
        noise = self.choice(
            ["", "", "", "", "", "", "!!", " |", self.choice("#*$%&") * 3]
        )
        text, spans = self._filler(noise), []
        if self.random() < 0.55:
            prefix, placeholder, suffix = _PLACEHOLDER.split(
                self._choose(self.choice(_PII_TEMPLATES)).lstrip()
            )
            kind, _, format_name = placeholder.partition(":")
            value = self._spell(format_name or kind)
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        else:
            text += self._expand(self.choice(_NON_PII_TEMPLATES)).lstrip()
        return (
            f"{text}{noise or self.choice(['', '', '.', ','])} {self._filler(noise)}".rstrip(),
            spans,
        )

    def _filler(self, noise: str) -> str:
        """Generate up to eight words of prose-like or spam-like filler, each followed by a space."""
        styles = [str.lower] * 8 + [str.capitalize, str.upper]
        style = str.upper if noise == "!!" else self.choice(styles)
        text = ""
        for _ in range(self.randint(0, 8)):
            word = style(self._word())
            starts_sentence = text.endswith(". ") or (not text and self.random() < 0.3)
            text += f"{word[0].upper() if starts_sentence else word[0]}{word[1:]}{self.choice(['.', ',', *[''] * 10])}{noise} "
        return text

    def _word(self) -> str:
        return (
            self.choice(_COMMON_WORDS) if self.random() < 0.3 else self._spell("word")
        )

    def _choose(self, template: str) -> str:
        return _CHOICE.sub(lambda match: self.choice(match[1].split("|")), template)

    def _expand(self, template: str) -> str:
        with_digits = re.sub(
            "#", lambda _: self.choice(string.digits), self._choose(template)
        )
        return _PLACEHOLDER.sub(
            lambda placeholder: self._spell(placeholder[1]), with_digits
        )

    def _characters(self, alphabet: str, *lengths: int) -> str:
        return "".join(self.choices(alphabet, k=self.choice(lengths)))

    def _spell(self, placeholder: str) -> str:
        match placeholder:
            case "word":
                return self._characters(
                    string.ascii_lowercase + "aaeeeiouéü",
                    *range(1, 11),
                    *range(2, 28, 3),
                )
            case "Word":
                return self._characters(
                    string.ascii_lowercase + "aaeeeiouéü", *range(3, 12)
                ).capitalize()
            case "WORD" | "initial":
                return self._characters(
                    string.ascii_uppercase, 3 if placeholder == "WORD" else 1
                )
            case "stutter":
                words = (
                    self.choice([str.lower, str.title])(self._word())
                    for _ in range(self.randint(1, 3))
                )
                return " ".join(
                    " ".join([word] * self.randint(2, 20)) for word in words
                )
            case "given":
                return self.choice(_GIVEN_NAMES)
            case "hex":
                return self._characters("0123456789abcdef", 12, 16, 18, 24, 32, 40, 64)
            case "mixed":
                return self._characters(
                    string.ascii_letters + string.digits, 10, 14, 18, 24, 36
                )
            case "capitals":
                return self._characters(string.ascii_uppercase + "234567", 16)
            case "open" | "close":
                return "(" if placeholder == "open" else ")"
        return self._expand(self.choice(_ENTITY_FORMATS[placeholder]))
