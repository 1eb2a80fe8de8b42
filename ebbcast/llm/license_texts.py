"""Training data for the licence classifier: licence names, notices and negative examples with similar vocabulary."""

from itertools import product

# Common spellings of the conditions that a Creative Commons licence may add to attribution.
_CC_CONDITIONS = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
}


def _creative_commons_names(*conditions: str) -> tuple[str, ...]:
    code = "-".join(["BY", *conditions])
    names = [
        "-".join(["Creative Commons Attribution", *spellings])
        for spellings in product(*map(_CC_CONDITIONS.get, conditions))
    ]
    versioned_names = (
        f"{names[0]} 4.0 International",
        f"{names[-1]} 3.0 Unported License",
        f"CC {code} 4.0",
    )
    return (
        *names,
        *versioned_names,
        f"CC {code}",
        f"creativecommons.org/licenses/{code}",
    )


def _gnu_names(code: str, versions: tuple[str, ...], *titles: str) -> tuple[str, ...]:
    versioned_names = (
        name
        for version in versions
        for name in (f"{code}-{version}", f"{code}v{version[0]}")
    )
    return (
        *titles,
        f"{titles[0]}, version {versions[-1].removesuffix('.0')}",
        f"GNU {code}",
        code,
        *versioned_names,
    )


# Common names for each licence family.
LICENSE_NAMES = {
    "MIT": (
        "MIT License",
        "MIT License (MIT)",
        "MIT licensed",
        "Expat License",
        "License: MIT",
        "Identifier: MIT",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ),
    "BSD": (
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-clause BSD",
        "BSD-style license",
        "BSD licensed",
    ),
    "ISC": ("ISC License", "License: ISC", "Identifier: ISC"),
    "GPL": _gnu_names("GPL", ("2.0", "3.0"), "GNU General Public License"),
    "LGPL": _gnu_names(
        "LGPL",
        ("2.1", "3.0"),
        "GNU Lesser General Public License",
        "GNU Library General Public License",
    ),
    "AGPL": _gnu_names("AGPL", ("3.0",), "GNU Affero General Public License"),
    "GFDL": _gnu_names("GFDL", ("1.3",), "GNU Free Documentation License"),
    "MPL": (
        "Mozilla Public License",
        "Mozilla Public License, v. 2.0",
        "MPL-2.0",
        "MPL-1.1",
    ),
    "EPL": (
        "Eclipse Public License",
        "Eclipse Public License v. 2.0",
        "EPL-2.0",
        "EPL-1.0",
    ),
    "Artistic": ("Artistic License", "Artistic-2.0", "same terms as Perl itself"),
    "CC-BY": _creative_commons_names(),
    "CC-BY-SA": _creative_commons_names("SA"),
    "CC-BY-ND": _creative_commons_names("ND"),
    "CC-BY-NC": (
        *_creative_commons_names("NC"),
        *_creative_commons_names("NC", "SA"),
        *_creative_commons_names("NC", "ND"),
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
    "proprietary": ("proprietary license", "End User License Agreement"),
}

# Distinctive clauses from each family's licence text or standard notice, in their original order.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify",
        "shall be included in all copies or substantial portions of the Software",
    ),
    "Apache": (
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing",
        "the specific language governing permissions and limitations",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    **{
        family: (
            f"under the terms of the {LICENSE_NAMES[family][0]} as published by the Free Software Foundation",
            f"See the {LICENSE_NAMES[family][0]} for more details",
            f"You should have received a copy of the {LICENSE_NAMES[family][0]}",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document",
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ),
    "proprietary": (
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
    ),
}

# Phrases that mark a work as proprietary only if no rights are granted, since they often precede an open licence.
RIGHTS_RESERVED_PHRASES = (
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Tous droits réservés",
    "Todos los derechos reservados",
)

# Sentences shared by the notices of many families, so they do not identify any one of them.
BOILERPLATE = (
    "Copyright (c) 2020 the authors and contributors.",
    "This program is free software; you can redistribute it and/or modify it.",
    "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.",
    "Either version 2 of the License, or (at your option) any later version.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
    "In no event shall the copyright holders be liable for any claim, damages or other liability.",
    "Everyone is permitted to copy and distribute verbatim copies of this license document.",
    "You may not use this file except in compliance with the License. You may obtain a copy of the License.",
)

# Sentence templates with a placeholder for the licence name.
SENTENCE_TEMPLATES = (
    "{}",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}, or any later version.",
    "Text is available under a {} license; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "Except where otherwise noted, content on this site is provided under {}.",
    "To view a copy of this license, visit {}.",
    "You may use, share and adapt the library, the data and the code according to the {}.",
    "The contents of this file are subject to the {}.",
)

# Negative examples: phrases that fit the sentence templates but do not name a known licence.
OTHER_TERMS = (
    "agreement",
    "same conditions",
    "state law",
    "Version 2.0 brand",
    "new license",
    "general 4.0 rules",
    "International 3.0 treaty",
    "Public License",
    "Software License, version 3",
    "free documentation",
    "non-commercial share scheme",
)

# Sentences that use licence vocabulary but grant no rights.
HARD_NEGATIVES = (
    "She lost her driving license and applied for a new one.",
    "The general public may visit free of charge.",
    "A professor at MIT published the work.",
    "Er kommt mit dem Zug, und alle kommen mit.",
    "Tous les jours, todos los días.",
    "The Apache server was updated to version 2.0.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "All seats are reserved, and human rights are for all.",
    "Please cc me by Monday.",
    "Mozilla released version 3.0 to the public.",
    "The House of Commons found a creative answer.",
    "The domain is public, and the file is in the source folder.",
    "The software runs on BSD and on GNU systems.",
    "Permission to copy the documentation was not granted.",
    "The eclipse gave an artistic view of the public library.",
    "The bank holds no derivatives, and its works in NC and SA are alike.",
    "Attribution of the painting is universal, but the score was 1-0.",
)
