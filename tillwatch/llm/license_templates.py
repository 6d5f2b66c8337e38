"""License text templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for ``label``. A match requires at least ``min_similarity`` of its words to appear in order.

    A ``min_similarity`` of 1 requires an exact phrase match.
    """

    label: str
    text: str
    min_similarity: float = 1.0


# Minimal key phrases for three license categories.
BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# Names of specific licenses.
NAME_TEMPLATES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# The opening sentences of public license notices, which are often quoted with small changes.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        0.8,
    ),
    LicenseTemplate(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.8,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.8,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        0.8,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        0.8,
    ),
)

DEFAULT_TEMPLATES = BASE_TEMPLATES + NAME_TEMPLATES + NOTICE_TEMPLATES
