"""Notice templates for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice's `text` and the `key_phrases` that a match must contain word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a license family anywhere in a text, mapped to the family's label.
FAMILY_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def _build_gnu_templates(label: str, name: str, version: str) -> list[LicenseTemplate]:
    header = (
        f"free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    return [
        LicenseTemplate(label, text, (name, f"version {version}"))
        for text in (header, short_notice)
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[LicenseTemplate]:
    label = f"cc-{code.lower()}-4.0"
    titles = (f"CC {code} 4.0", f"Creative Commons {name} 4.0")
    return [LicenseTemplate(label, title, (title,)) for title in titles]


# The opening words of each license's standard notice. Labels are lowercase SPDX identifiers where available.
STANDARD_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    *_build_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_build_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_build_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_build_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_build_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0", ("CC0 1.0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
)
