"""Templates for license detection: the names of common licenses and their standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. A ``min_similarity`` below 1 allows fuzzy matches."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


TEMPLATE_SCHEMA = "name string, label string, text string, min_similarity double"

BASE_PHRASES = (
    LicenseTemplate("mit-phrase", "mit", "under the MIT License"),
    LicenseTemplate("apache-2-phrase", "apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

OTHER_PHRASES = (
    LicenseTemplate("gpl-phrase", "gpl", "GNU General Public License"),
    LicenseTemplate("lgpl-phrase", "lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl-phrase", "agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-phrase", "mpl", "Mozilla Public License"),
    LicenseTemplate("bsd-phrase", "bsd", "under the BSD License"),
    LicenseTemplate("cc-by-sa-phrase", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd-phrase", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc0-name", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("reserved-phrase", "all-rights-reserved", "All rights reserved"),
)

# The opening sentences of these licenses or of their recommended file headers.
NOTICES = (
    LicenseTemplate(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        0.8,
    ),
    LicenseTemplate(
        "apache-2-notice",
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    LicenseTemplate(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        0.8,
    ),
    LicenseTemplate(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        0.8,
    ),
    LicenseTemplate(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file",
        0.8,
    ),
    LicenseTemplate(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.8,
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
