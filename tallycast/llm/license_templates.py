"""Text templates used by the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text that is reported as ``label`` when at least ``min_coverage`` of its words match in order.

    With a coverage of 1, the words must also be consecutive. Matching ignores case and punctuation.
    """

    name: str
    label: str
    text: str
    min_coverage: float = 1.0


# The names of the three most common licenses.
BASE_PHRASES = (
    LicenseTemplate("mit-name", "mit", "MIT License"),
    LicenseTemplate("apache-name", "apache", "Apache License"),
    LicenseTemplate("gpl-name", "gpl", "General Public License"),
)

# Additional license names, SPDX tags and short markers.
LICENSE_MARKERS = (
    LicenseTemplate("lgpl-name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl-name", "agpl", "Affero General Public License"),
    LicenseTemplate("mpl-name", "mpl", "Mozilla Public License"),
    LicenseTemplate("bsd-2-name", "bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-name", "bsd", "BSD 3-Clause"),
    LicenseTemplate("mit-tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-tag", "apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl-tag", "gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("cc-by-mark", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa-mark", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc-mark", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd-mark", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("cc0-mark", "cc0", "CC0 1.0"),
    LicenseTemplate("reserved-mark", "all-rights-reserved", "All rights reserved"),
)

# The opening sentences of the licenses' standard notices, which are often quoted with small changes.
NOTICES = (
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        0.7,
    ),
    LicenseTemplate(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        0.7,
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.7,
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

TEMPLATES = BASE_PHRASES + LICENSE_MARKERS + NOTICES
