"""Default notice templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice, with its SPDX id (``license``) and reuse category (``terms``)."""

    license: str
    terms: str
    text: str


TERMS = ("public-domain", "permissive", "copyleft", "non-commercial", "reserved")
"""Reuse categories, ordered from least to most restrictive."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_GNU_NOTICE = """you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation, either version {version} of the License"""

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "reserved"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "reserved"),
)

# Standard one-line notices and opening excerpts of the public license texts.
TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "Released under the MIT License"),
    LicenseTemplate("MIT", "permissive", "Licensed under the MIT License"),
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "Unlicense",
        "public-domain",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "CC0-1.0", "public-domain", "CC0 1.0 Universal Public Domain Dedication"
    ),
    LicenseTemplate("LicenseRef-Reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(spdx_id, "copyleft", notice.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for notice in ("licensed under the GNU {name}, version {version}", _GNU_NOTICE)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", terms, notice)
        for code, name, terms in _CREATIVE_COMMONS
        for notice in (
            f"Licensed under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International",
        )
    ),
)
