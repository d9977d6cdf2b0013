"""Reference text for training the license classifier and for template matching."""

# Common names and SPDX identifiers for each license family.
NAMES = {
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "mit": [
        "MIT License",
        "Expat License",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ],
    "bsd": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC"],
    "mpl": ["Mozilla Public License", "MPL-2.0", "MPL-1.1"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL",
    ],
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3"],
    "gfdl": ["GNU Free Documentation License", "GFDL"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "public-domain": ["CC0", "Unlicense", "Public Domain Dedication"],
}

# Distinctive excerpts from each family's standard notices and license texts.
PASSAGES = {
    "apache": [
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS',
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "has waived all copyright and related or neighboring rights",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

# Sentence fragments used to generate synthetic license grants.
SUBJECTS = [
    "",
    "",
    "This work is",
    "This project is",
    "The code is",
    "Text is",
    "This file is",
]
VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]
PREPOSITIONS = ["under", "under the", "under a", "under the terms of the"]
VERSIONS = [
    "",
    "",
    "version 2.0",
    "version 3",
    "v2",
    "3.0",
    "4.0",
    "4.0 International",
    "2.1",
]

# Licenses outside the supported families, labeled as unknown.
OTHER_NAMES = [
    "Eclipse Public License",
    "European Union Public License",
    "Artistic License",
    "Boost Software License",
    "Open Government Licence",
    "Business Source License",
    "SIL Open Font License",
    "zlib License",
    "license in the root folder",
    "end user license agreement",
]

# Synthetic negative examples that share vocabulary with license notices.
HARD_NEGATIVES = [
    "She renewed her driving license and reserved a table for all of us",
    "The Apache web server writes one log file per day",
    "Apache Spark version 3.0 was released in June",
    "He studied at MIT and published his work there",
    "The general public may use the library free of charge",
    "A gnu is a large antelope, lesser known than the zebra",
    "Human rights apply to all people under the law",
    "Please send a cc to the office by Friday",
    "The domain was sold at a public auction",
    "Permission to land is granted by the tower",
    "Mozilla released a new version of its browser",
    "The House of Commons debated the creative industries",
    "This program runs on Linux and BSD systems",
    "All seats are reserved, and copying the answers is prohibited",
    "The attribution of this painting is in doubt",
    "Er kam mit dem Zug, und alle kannten ihre Rechte",
    "Tous les citoyens ont des droits, et sa place est ici",
    "Todos los días hablamos de los derechos humanos",
]
