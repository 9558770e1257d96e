"""Generate counterfactual sentences that differ only in their identity terms."""

import random
import re
from collections.abc import Iterator, Sequence

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

# English identity terms, grouped into adjectives, plural nouns and singular nouns. Terms within a
# group are interchangeable.
ENGLISH_IDENTITY_GROUPS = (
    """gay lesbian bisexual queer homosexual heterosexual straight transgender trans nonbinary
    female male muslim christian jewish catholic protestant hindu buddhist sikh atheist black white
    asian african arab hispanic latino european american indian chinese japanese mexican indigenous
    deaf blind disabled autistic elderly young""".split(),
    """women men girls boys lesbians gays muslims christians jews catholics protestants hindus
    buddhists sikhs atheists asians africans arabs latinos europeans americans indians mexicans
    immigrants refugees""".split(),
    "woman man girl boy jew immigrant refugee".split(),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"([^\W\d_]+)")


class IdentityTermSwapper:
    """Replaces single-word identity terms with alternatives from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        groups = [
            [term.lower() for term in group] for group in groups if len(set(group)) > 1
        ]
        self.alternatives = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }

    def counterfactuals(self, text: str, swaps: int) -> Iterator[tuple[str, str]]:
        """Yield ``swaps`` lower-cased (original, swapped) pairs per sentence with an identity term.

        The random generator is seeded with the text, so a retried task produces the same pairs.
        """
        text = text.lower()
        if self.alternatives.keys().isdisjoint(_WORD_PATTERN.findall(text)):
            return
        rng = random.Random(text)
        for sentence in _SENTENCE_PATTERN.findall(text):
            tokens = _WORD_PATTERN.split(sentence)
            if not self.alternatives.keys().isdisjoint(tokens):
                choices = [self.alternatives.get(token, [token]) for token in tokens]
                for _ in range(swaps):
                    yield sentence, "".join(map(rng.choice, choices))
