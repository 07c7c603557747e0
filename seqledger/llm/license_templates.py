"""Text templates for license detection. A license may have any number of templates."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A line or paragraph that indicates a license, paired with its SPDX identifier.

    A template marked ``only_supports`` also appears in other licenses, so it only counts when
    another template matches too.
    """

    license: str
    text: str
    only_supports: bool = False


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Keywords that identify a license family, and keywords that distinguish variants within a family.
FAMILY_WORDS = (
    """agpl apache artistic boost bsd bsl business busl cc commons eclipse epl gnu
    gpl isc lgpl mit mozilla mpl server sspl unlicense zlib""".split()
)
VARIANT_WORDS = (
    "affero lesser nc nd noderivatives noderivs noncommercial sa sharealike".split()
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Common names for each license, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "BUSL-1.1": ("Business Source License 1.1",),
    **{
        f"CC-{short}-4.0": (
            f"CC {short} 4.0",
            f"Creative Commons {long} 4.0 International License",
        )
        for short, long in _CREATIVE_COMMONS_NAMES.items()
    },
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "EPL-1.0": ("Eclipse Public License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "SSPL-1.0": ("Server Side Public License, Version 1",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib License",),
}

# Notice templates, each with a placeholder for the license name.
_NOTICES = (
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
)

# Titles, standard headers and grant clauses quoted from the license texts.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions"
    " and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation"
    " and/or other materials provided with the distribution."
)
_BSD_THIRD_CONDITION = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_CLAUSES = {
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
    "AGPL-3.0": (
        "GNU Affero General Public License Version 3, 19 November 2007",
        _GNU_HEADER.format("Affero General", 3),
    ),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004 www.apache.org/licenses",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (_BSD_GRANT, _BSD_CONDITIONS),
    "BSD-3-Clause": (
        _BSD_GRANT,
        _BSD_CONDITIONS,
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}",
    ),
    "GPL-2.0": (
        "GNU General Public License Version 2, June 1991",
        _GNU_HEADER.format("General", 2),
    ),
    "GPL-3.0": (
        "GNU General Public License Version 3, 29 June 2007",
        _GNU_HEADER.format("General", 3),
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    "LGPL-2.0": (
        "GNU Library General Public License Version 2, June 1991",
        _GNU_HEADER.format("Library General", 2),
    ),
    "LGPL-2.1": (
        "GNU Lesser General Public License Version 2.1, February 1999",
        _GNU_HEADER.format("Lesser General", 2.1),
    ),
    "LGPL-3.0": (
        "GNU Lesser General Public License Version 3, 29 June 2007",
        _GNU_HEADER.format("Lesser General", 3),
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, notice.format(name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICES
    ),
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in _CLAUSES.items()
        for text in texts
    ),
    LicenseTemplate("BSD-3-Clause", _BSD_THIRD_CONDITION, only_supports=True),
)
