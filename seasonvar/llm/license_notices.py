"""Common licence wording, used to train the classifier and to confirm its predictions."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from importlib.resources import files
from itertools import product
from typing import NamedTuple

from seasonvar.llm.spdx import TAG

UNKNOWN = "unknown"
# Placeholder for any word outside the classifier's vocabulary.
OOV_WORD = "xxx"


class LicenseFamily(NamedTuple):
    """The names, SPDX identifiers and boilerplate sentences of a licence family.

    ``names`` count as notices on their own, while ``short_names`` need a licensing context.
    """

    names: Sequence[str] = ()
    short_names: Sequence[str] = ()
    identifiers: Sequence[str] = ()
    sentences: Sequence[str] = ()

    @property
    def tags(self) -> list[str]:
        return [f"{TAG} {identifier}" for identifier in self.identifiers]

    @property
    def texts(self) -> list[str]:
        """The full licence texts available in ``license_texts`` for the family's identifiers."""
        paths = [
            files(__package__) / "license_texts" / f"{identifier}.txt"
            for identifier in self.identifiers
        ]
        return [path.read_text(encoding="utf-8") for path in paths if path.is_file()]


def _build_gnu_family(
    short_name: str, variants: Sequence[str], versions: Sequence[str]
) -> LicenseFamily:
    names = [
        f"{prefix}{variant}General Public License"
        for prefix in ("GNU ", "")
        for variant in variants
    ]
    grant = (
        "free software: you can redistribute it and/or modify it under the terms of the "
        f"{names[0]} as published by the Free Software Foundation"
    )
    identifiers = [
        f"{short_name}-{version}{suffix}"
        for version in versions
        for suffix in ("", "-only", "-or-later")
    ]
    return LicenseFamily(
        [*names, f"GNU {short_name}", f"{short_name} license"],
        [short_name],
        identifiers,
        [grant],
    )


# Current and historical spellings of the Creative Commons licence conditions.
_CC_CONDITIONS = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": (
        "NoDerivatives",
        "NoDerivs",
        "No Derivatives",
        "No Derivs",
        "No Derivative Works",
    ),
    "SA": ("ShareAlike", "Share Alike"),
}


def _build_creative_commons_family(*codes: str) -> LicenseFamily:
    names = [
        f"{prefix} {code}" for prefix in ("CC", "Creative Commons") for code in codes
    ]
    names += [f"creativecommons.org/licenses/{code.lower()}" for code in codes]
    for code in codes:
        spellings = product(
            ["Attribution"],
            *[_CC_CONDITIONS[condition] for condition in code.split("-")[1:]],
        )
        names += [f"Creative Commons {'-'.join(spelling)}" for spelling in spellings]
    return LicenseFamily(names, identifiers=[f"CC-{code}-4.0" for code in codes])


# Names, SPDX identifiers and boilerplate sentences of the licence families.
LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("AGPL", ["Affero "], ["3.0"]),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache 2.0 license"),
        ("Apache",),
        ("Apache-2.0",),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "3-clause BSD license",
            "BSD-style license",
        ),
        ("BSD", "New BSD", "Simplified BSD"),
        ("BSD-2-Clause", "BSD-3-Clause", "0BSD"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "CC-BY": _build_creative_commons_family("BY"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "BY-NC-ND", "BY-NC-SA"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA"),
    "EPL": LicenseFamily(("Eclipse Public License",), ("EPL",), ("EPL-1.0", "EPL-2.0")),
    "GPL": _build_gnu_family("GPL", [""], ["2.0", "3.0"]),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "LGPL": _build_gnu_family("LGPL", ["Lesser ", "Library "], ["2.1", "3.0"]),
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "MIT-style license"),
        ("MIT",),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "MPL": LicenseFamily(("Mozilla Public License",), ("MPL",), ("MPL-2.0",)),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "CC0 Public Domain Dedication", "Creative Commons Zero"),
        ("CC0", "Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
    "rights-reserved": LicenseFamily(
        sentences=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
            "Tous droits réservés",
        )
    ),
}

# Name patterns for licences outside the known families.
_OTHER_FAMILY = LicenseFamily(
    short_names=[
        f"xxx {variant}License"
        for variant in (
            "",
            "",
            "xxx ",
            "Public ",
            "Software ",
            "Community ",
            "Free Documentation ",
        )
    ],
    identifiers=["xxx", "xxx-1.0"],
)

# Fragments used to assemble synthetic notices.
_SUBJECTS = [
    "",
    "",
    "This work is",
    "This project is",
    "This file is",
    "The source code is",
]
_VERBS = [
    "licensed",
    "licensed",
    "released",
    "distributed",
    "made available",
    "published",
    "xxx",
]
_PREPOSITIONS = ["under", "under the", "under a", "under the terms of the"]
_OPENINGS = [
    "License:",
    "License:",
    "This Source Code Form is subject to the terms of the",
    "Use of this source code is governed by a",
]
_VERSIONS = ["", "", "", "2.0", "v3", "version 3 or later", "Version 2.0", "v. 2.0"]
_EDITIONS = [
    "3.0 Unported License",
    "4.0 International License",
    "4.0 International",
    "4.0",
]
_ENDINGS = ["", ".", ".", ".", ", see the LICENSE file for details.", " xxx xxx."]
_CONJUNCTIONS = ["or", "or the", "and the", "and xxx under"]

# Sentences that use licence vocabulary without granting or reserving any rights.
_HARD_NEGATIVES = [
    "She renewed her driving license last week.",
    "The bar lost its license to sell wine.",
    "He applied for a xxx license.",
    "They took away his xxx license.",
    "The doctor is licensed in two states.",
    "The clinic is licensed under state law.",
    "License plate: xxx 123",
    "xxx: xxx 1.0, xxx identifier: xxx",
    "See the LICENSE file for details.",
    "Copyright 2020 xxx xxx.",
    "He studied at MIT and works on free software.",
    "MIT is a school, and ISC is a company.",
    "The Apache are a people of the southwest.",
    "We run Apache 2.4 on BSD.",
    "Mozilla made its plans public during the eclipse.",
    "The EPL season starts in August.",
    "The table was reserved for all of us.",
    "All people have rights under the law.",
    "The general public was not admitted to the work.",
    "The new version was released under great pressure.",
    "The xxx was released under the xxx of the xxx.",
    "The book was published under the name xxx.",
    "This is made available to you by the public library.",
    "Permission to use the hall is granted by the mayor.",
]

Example = tuple[str, set[str]]


class _NoticeGenerator:
    def __init__(self, prose: Sequence[str], rng: random.Random) -> None:
        self._prose = [*prose, *_HARD_NEGATIVES, "xxx xxx."]
        self._rng = rng
        self._pick = rng.choice

    def _name(self, family: LicenseFamily) -> str:
        name = self._pick(
            [*family.names, *family.short_names * 2, self._pick(family.identifiers)]
        )
        editions = _EDITIONS if family.identifiers[0].startswith("CC") else []
        return f"{name} {self._pick([*_VERSIONS, *editions])}".strip()

    def _opening(self) -> str:
        generated = " ".join(map(self._pick, (_SUBJECTS, _VERBS, _PREPOSITIONS)))
        return self._pick([generated, generated, self._pick(_OPENINGS)])

    def worn(self, text: str) -> str:
        """Replace about 10% of the words with ``OOV_WORD``, unless there are fewer than five."""
        words = text.split()
        return " ".join(
            w if len(words) < 5 or self._rng.random() > 0.1 else "xxx" for w in words
        )

    def notice(self, *families: LicenseFamily) -> str:
        """Generate either one notice per family or a single notice naming all of them."""
        if all(family.identifiers for family in families) and self._rng.random() < 0.6:
            names = f" {self._pick(_CONJUNCTIONS)} ".join(map(self._name, families))
            return f"{self._opening()} {names}{self._pick(_ENDINGS)}"
        if len(families) > 1:
            return " ".join(map(self.notice, families))
        (family,) = families
        standalone_names = [
            f"{name} {self._pick(_VERSIONS)}".strip() for name in family.names
        ]
        forms = [
            form
            for form in (
                standalone_names,
                family.tags,
                list(map(self.worn, family.sentences)),
            )
            if form
        ]
        return self._pick(self._pick(forms)) + self._pick(["", "."])

    def near_miss(self) -> str:
        """Generate a hard negative example.

        This is an unrelated sentence with licence vocabulary, a short name outside a licensing
        context, or a notice fragment that omits the licence name.
        """
        short_name = self._pick(
            [
                name
                for family in LICENSE_FAMILIES.values()
                for name in family.short_names[:1]
            ]
        )
        opening = self._opening().split()
        ending = self._pick([*_VERSIONS, *_EDITIONS, "License"])
        truncated_opening = " ".join(opening[: self._rng.randint(1, len(opening))])
        prose = " ".join(self._pick(self._prose).split()[:24])
        return self._pick(
            [
                *[self.amid_prose(self.worn(self._pick(_HARD_NEGATIVES)))] * 4,
                *[
                    self.amid_prose(
                        f"{self._pick(['xxx', ''])} {short_name} {self._pick(['xxx', '.'])}"
                    )
                ]
                * 2,
                f"{prose} {truncated_opening}",
                f"{ending}. {prose}",
            ]
        )

    def amid_prose(self, text: str) -> str:
        before, after = (
            self._pick(self._prose).split() * self._pick([0, 1]) for _ in range(2)
        )
        return " ".join([*before[-24:], text, *after[:24]])


def generate_synthetic_notices(
    prose: Sequence[str], examples_per_class: int, rng: random.Random
) -> Iterator[Example]:
    """Yield synthetic texts, each labelled with the licence families it names.

    Each known family gets ``examples_per_class`` examples and ``unknown`` three times as many, some
    of which also name a second family. These are followed by negative examples with no label.
    """
    generator = _NoticeGenerator(prose, rng)
    families = {**LICENSE_FAMILIES, UNKNOWN: _OTHER_FAMILY}
    classes = [*families, UNKNOWN, UNKNOWN]
    for label in classes * examples_per_class:
        similar_labels = [
            name
            for name in families
            if name[:2] == label[:2] or name[-3:] == label[-3:]
        ]
        second_label = rng.choice(rng.choice([classes, similar_labels]))
        labels = [label, second_label] if rng.random() < 0.35 else [label]
        yield generator.amid_prose(generator.notice(*map(families.get, labels))), set(
            labels
        )
    for _ in range(10 * examples_per_class):
        yield generator.near_miss(), set()
