"""Phrase and notice templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to match. If ``exact``, all of its words must appear consecutively, in order."""

    label: str
    text: str
    exact: bool = False


BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", exact=True),
    LicenseTemplate("apache-2", "apache license version 2", exact=True),
    LicenseTemplate("cc-by-nc", "cc by nc", exact=True),
)

# Short names and tags need an exact match, as word overlap alone would give false positives.
EXTRA_PHRASES = tuple(
    LicenseTemplate(label, text, exact=True)
    for label, text in (
        ("all-rights-reserved", "all rights reserved"),
        ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
        ("cc-by", "CC BY 4.0"),
        ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
        ("cc-by-nd", "CC BY-ND"),
        ("cc-by-sa", "CC BY-SA"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
        ("cc0", "CC0 1.0"),
        ("gpl-2", "GNU General Public License, version 2"),
        ("gpl-3", "GNU General Public License, version 3"),
        ("agpl", "GNU Affero General Public License"),
        ("lgpl", "GNU Lesser General Public License"),
        ("mit", "SPDX-License-Identifier: MIT"),
    )
)

# Opening sentences of standard license notices, as officially published.
NOTICES = (
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = BASE_PHRASES + EXTRA_PHRASES + NOTICES
