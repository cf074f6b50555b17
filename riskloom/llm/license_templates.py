"""Text templates for detecting common licenses."""

from typing import NamedTuple

# License categories, from least to most restrictive. No permissions can be assumed for an unknown license.
UNKNOWN = "unknown"
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    UNKNOWN,
    "proprietary",
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """One text variant of a license. A match must contain all ``key_words``, which distinguish it from similar licenses.

    Templates with ``is_name`` set are too short for fuzzy matching: all their words must appear consecutively.
    """

    license: str
    terms: str
    text: str
    key_words: str = ""
    is_name: bool = False


# GNU licenses as (identifier, name qualifier, version).
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.0", "Lesser", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Creative Commons licenses as (code, name, terms).
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# License titles and common aliases, keyed by terms and identifier. An unversioned identifier covers any version.
_LICENSE_NAMES_BY_TERMS = {
    "public_domain": {
        "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
        "Unlicense": ["The Unlicense"],
    },
    "permissive": {
        "0BSD": ["BSD Zero Clause License"],
        "Apache-1.1": ["Apache Software License, Version 1.1"],
        "Apache-2.0": [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "License: Apache-2.0",
        ],
        "Artistic-1.0": ["Artistic License"],
        "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
        "BSD-2-Clause": ["BSD 2-Clause"],
        "BSD-3-Clause": ["BSD 3-Clause"],
        "BSL-1.0": ["Boost Software License"],
        "ISC": ["ISC License"],
        "MIT": ["MIT License", "MIT Licence", "License: MIT"],
        "MIT-0": ["MIT No Attribution", "License: MIT-0"],
        "PSF-2.0": ["Python Software Foundation License"],
        "Zlib": ["zlib License"],
    },
    "copyleft": {
        "AGPL": ["GNU Affero General Public License"],
        "CDDL-1.0": ["Common Development and Distribution License"],
        "EPL-1.0": ["Eclipse Public License - v 1.0", "Eclipse Public License 1.0"],
        "EPL-2.0": ["Eclipse Public License - v 2.0", "Eclipse Public License 2.0"],
        "EUPL-1.2": ["European Union Public Licence v. 1.2"],
        "GFDL": ["GNU Free Documentation License"],
        "GFDL-1.1": ["GNU Free Documentation License, Version 1.1"],
        "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
        "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
        "GPL": ["GNU General Public License"],
        "GPL-1.0": ["GNU General Public License, Version 1"],
        "LGPL": [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
        ],
        "MPL-1.1": [
            "Mozilla Public License, Version 1.1",
            "Mozilla Public License 1.1",
        ],
        "MPL-2.0": [
            "Mozilla Public License, Version 2.0",
            "Mozilla Public License 2.0",
            "MPL-2.0",
        ],
        "ODbL-1.0": ["Open Database License"],
        "OFL-1.1": ["SIL Open Font License"],
    },
}

# Published license grants and standard notices.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_MOZILLA_NOTICE = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_NOTICE_FORMATS = (
    "Licensed under the GNU {kind} General Public License, version {version}.",
    """is free software: you can redistribute it and/or modify it
    under the terms of the GNU {kind} General Public License
    as published by the Free Software Foundation, either version {version} of the License""",
)


def _creative_commons_titles(code: str, name: str) -> list[str]:
    """Return the short and long titles of a license, including the NoDerivs spelling used before version 4.0."""
    title = f"Creative Commons {name}"
    return list(
        dict.fromkeys([f"CC {code}", title, title.replace("NoDerivatives", "NoDerivs")])
    )


_OPEN_LICENSES = (
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate(
        "MIT", "permissive", "Released under the MIT License.", "under MIT License"
    ),
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_GRANT),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}", "endorse"
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed under the Apache License, Version 2.0.",
        "Apache 2",
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_NOTICE, "Apache 2"),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_NOTICE, "Mozilla 2"),
    *(
        LicenseTemplate(
            license_id,
            "copyleft",
            notice.format(kind=kind, version=version),
            f"GNU {kind} {version}",
        )
        for license_id, kind, version in _GNU_LICENSES
        for notice in _GNU_NOTICE_FORMATS
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}",
            terms,
            f"Licensed under {title} {version}",
            f"{title} {float(version):g}",
        )
        for code, name, terms in _CREATIVE_COMMONS_LICENSES
        for title in _creative_commons_titles(code, name)
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)

_ALL_LICENSE_NAMES = (
    *(
        (license_id, terms, text)
        for terms, names in _LICENSE_NAMES_BY_TERMS.items()
        for license_id, texts in names.items()
        for text in texts
    ),
    *(
        (license_id, "copyleft", text)
        for license_id, kind, version in _GNU_LICENSES
        for text in (
            f"GNU {kind} General Public License, Version {version}",
            f"{license_id[:-4]}v{version}",
            license_id,
        )
    ),
    *(
        (f"CC-{code}-{version}".rstrip("-"), terms, f"{title} {version}")
        for code, name, terms in _CREATIVE_COMMONS_LICENSES
        for title in _creative_commons_titles(code, name)
        # Skip the unversioned "CC BY", which causes too many false positives.
        for version in (
            *_CREATIVE_COMMONS_VERSIONS,
            *([] if title == "CC BY" else [""]),
        )
    ),
)

TEMPLATES = (
    *_OPEN_LICENSES,
    *(
        LicenseTemplate(*entry, is_name=True)
        for entry in dict.fromkeys(_ALL_LICENSE_NAMES)
    ),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."),
)
