"""Identity terms and term swapping for generating counterfactual sentences."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

# Neutral identity terms. Terms on the same line are interchangeable within a sentence.
IDENTITY_FAMILIES = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "gay lesbian bisexual queer straight heterosexual homosexual transgender nonbinary",
    "gays lesbians bisexuals heterosexuals homosexuals",
    "black white asian african european hispanic latino arab indigenous",
    "american mexican canadian chinese indian japanese nigerian turkish german",
    "americans mexicans canadians africans asians europeans arabs immigrants refugees",
    "woman man girl boy",
    "women men girls boys",
    "female male",
    "blind deaf disabled autistic elderly",
    "christen muslime juden buddhisten atheisten frauen männer schwule lesben ausländer flüchtlinge",
    "chrétiens musulmans juifs bouddhistes athées femmes hommes homosexuels lesbiennes immigrés réfugiés",
    "cristianos musulmanes judíos budistas ateos mujeres hombres homosexuales lesbianas inmigrantes refugiados",
)


class IdentitySwapper:
    """Replaces identity terms in lowercase sentences with other terms from the same family."""

    def __init__(self, families: Sequence[str]):
        groups = [
            terms for family in families if len(terms := family.lower().split()) > 1
        ]
        self._others = {
            term: [other for other in terms if other != term]
            for terms in groups
            for term in terms
        }

    @property
    def terms(self) -> list[str]:
        return list(self._others)

    def variants(self, sentence: str, count: int) -> list[str]:
        """Return up to ``count`` distinct, deterministic counterfactuals, or none if no identity term occurs."""
        tokens = re.split(r"(\w+)", sentence)
        seed = zlib.crc32(sentence.encode())

        def swap_term(token: str, variant_seed: int) -> str:
            alternatives = self._others.get(token)
            return (
                alternatives[variant_seed % len(alternatives)]
                if alternatives
                else token
            )

        return sorted(
            {
                "".join(swap_term(token, seed + i) for token in tokens)
                for i in range(count)
            }
            - {sentence}
        )
