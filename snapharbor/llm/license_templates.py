"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``marks`` holds its distinguishing keywords, all of which must be aligned."""

    license: str
    terms: str
    marks: str
    text: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)

# Each entry is (SPDX identifier, category, required keywords, license name as it appears in text).
_LICENSE_NAMES = (
    ("MIT", "permissive", "mit license", "MIT License"),
    ("ISC", "permissive", "isc license", "ISC License"),
    ("Apache-2.0", "permissive", "apache license 2", "Apache License, Version 2.0"),
    ("Apache-2.0", "permissive", "apache license 2", "Apache 2.0 License"),
    ("BSD-2-Clause", "permissive", "bsd 2", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "bsd 3", "BSD 3-Clause License"),
    ("MPL-2.0", "copyleft", "mozilla 2", "Mozilla Public License, Version 2.0"),
    ("GPL-2.0", "copyleft", "gnu general 2", "GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "gnu general 3", "GNU General Public License, version 3"),
    (
        "LGPL-2.1",
        "copyleft",
        "gnu lesser 2",
        "GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "gnu lesser 3",
        "GNU Lesser General Public License, version 3",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "gnu affero 3",
        "GNU Affero General Public License, version 3",
    ),
    ("CC0-1.0", "public_domain", "cc0", "CC0 1.0"),
)

# Creative Commons licenses as (code, full name, category).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Standard grants and notices that the licenses ask authors to include in their work.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation, either version {} of the License"""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "granted sublicense", _MIT_GRANT),
    LicenseTemplate("ISC", "permissive", "fee granted provided", _ISC_GRANT),
    LicenseTemplate("Apache-2.0", "permissive", "apache 2", _APACHE_NOTICE),
    LicenseTemplate("BSD-2-Clause", "permissive", "retain reproduce", _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "retain reproduce endorse",
        f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "mozilla 2", _MOZILLA_NOTICE),
    LicenseTemplate("Unlicense", "public_domain", "unencumbered", _UNLICENSE_GRANT),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "reserved",
        "all rights reserved",
        "All rights reserved",
    ),
    *(
        LicenseTemplate(spdx_id, category, keywords, f"under the {name}")
        for spdx_id, category, keywords, name in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(
            spdx_id, category, keywords, _GNU_NOTICE.format(*name.split(", version "))
        )
        for spdx_id, category, keywords, name in _LICENSE_NAMES
        if name.startswith("GNU")
    ),
    *dict.fromkeys(
        LicenseTemplate(
            spdx_id, category, f"spdx {spdx_id}", f"SPDX-License-Identifier: {spdx_id}"
        )
        for spdx_id, category, *_ in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}", category, f"{name} {version}", f"{name} {version}"
        )
        for code, full_name, category in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
