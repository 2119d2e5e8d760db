"""Labelled phrases that the personal-data model learns from.

All names, addresses, numbers and keys are made up. A phrase is a template with fields in
braces; the words of a filled field carry its kind, all others none.
"""

from __future__ import annotations

import random
import string

# Label 0 is no personal data; the others in the order of their labels.
KINDS = ("name", "address", "account", "secret")
# A known name starts with a given name that the model can look up; letters and short are secrets that people choose.
OTHERS = ("known", "letters", "short", "plain", "capital", "shout")
LABELS = {**{kind: i for i, kind in enumerate(KINDS, 1)}, "known": 1, "letters": 4, "short": 4}

TEMPLATES = (
    "my name is {name} and", "My name is {name}.", "name: {name}", "Name: {name},", "Mr {name} said", "Mrs {name} was", "Ms {name},",
    "Dr {name} in", "Dear {name},", "signed {name}", "Signed, {name}.", "contact {name} at", "a man called {name} who",
    "lives at {address}.", "address: {address}", "Address: {address},", "resident at {address} since", "deliver to {address}",
    "account {account} at", "IBAN {account}.", "iban: {account}", "ssn {account}", "SSN: {account},", "social security number {account}",
    "passport {account}", "tax id {account}", "insurance number {account}",
    "password={secret}", "password: {secret}", "passwd={secret}", "token={secret}", "api_key = {secret}", 'secret: {secret}', "with {secret} in", "the key {secret}.", "{secret}",
    "version {plain}", "Version {plain}", "License, Version {plain}.", "in {plain}", "about {plain} people", "costs {plain} euros", "on page {plain}",
    # Without a cue, or with one in German, French or Spanish.
    "{known} wrote to us", "{name} wrote to us", "{known} said that", "{known} lives in", "and {known} was", "with {known} in", "{known} called", "for {known},", "by {known}.", "{known} and {known} met",
    "mein Name ist {name} und", "Name: {name}", "Herr {name} sagte", "Frau {name} hat", "Herrn {name},", "Liebe {name},", "Sehr geehrter Herr {name},", "{name} schrieb uns", "wohnt in {address}", "Adresse: {address}", "Anschrift: {address}", "Passwort: {secret}", "Kennwort: {secret}", "Konto {account}",
    "je m'appelle {name} et", "mon nom est {name}.", "Nom: {name}", "Monsieur {name} a", "Madame {name} est", "M. {name} a", "Mme {name},", "Cher {name},", "{name} a écrit", "habite au {address}", "adresse : {address}", "mot de passe: {secret}", "compte {account}",
    "me llamo {name} y", "mi nombre es {name}.", "Nombre: {name}", "Señor {name} dijo", "Señora {name} es", "Sr. {name},", "Sra. {name} ha", "Querida {name},", "{name} escribió a", "vive en {address}", "dirección: {address}", "contraseña: {secret}", "cuenta {account}",
    "password: {letters}", "Password: {letters}", "passwd: {letters}", "secret: {letters}", "passphrase: {letters}", "Passwort: {letters}", "mot de passe: {letters}", "contraseña: {letters}", "password={letters}", "password={short}", "password: {short}",
    "the password for", "password reset", "your password was", "my name was on", "the secret of", "is {capital} and", "in {capital} {capital} the", "{capital} {capital} {capital}", "the {capital} {capital} was", "by {capital} {capital}.", "{capital} said", "{capital}: {capital}", "{capital}. {capital} {capital},",
    "And And And And And And", "{shout} {shout}", "{shout} {shout} {shout} {shout}", "Und Und Und Und", "The The The The", "{capital} and {capital} {capital} in", "and {capital} {capital} is",
    "the name of the", "at this address the", "the contact was", "called it a", "lives in the", "a password is", "signed the", "{plain}", "number {plain}", "{plain} {plain} {plain} {plain}", "{plain} {plain} and {plain}", "by {plain} and",
)
# Common in one of the four languages and no ordinary word in any of them.
GIVEN_NAMES = frozenset(
    """adam alejandro alexander alice amelie ana andrea andreas andrew angela anna anne anthony antoine antonio barbara beatriz benjamin bernd
    birgit boris brian camille carla carlos carmen caroline catherine cecile charlotte chloe christian christine christopher claudia
    daniel daniela dario david deborah diego dieter dominique donald edward elena elif elisabeth elizabeth emily emma emmanuel eric
    fatima femke fernando florian francisco francois frank gabriel george gerard goran guillaume hana hannah hans heike helena helmut henri
    isabel isabelle ivo jacques james jana javier jennifer jessica johannes john jonas jorge jose joseph juan julia julie julien jürgen karen karin
    katharina kevin klaus kofi laura lena linda lucia luis lukas manuel margaret maria marie martin martina mary matthew matthias mehmet michael
    michel miguel mirek mohammed monika nadia nathalie nicolas nicole olga olivier otto pablo patricia patrick paul pedro peter petra philippe
    pierre rachel rafael rebecca richard robert ryan sabine samuel sandra sarah sebastian sergio simon sofia sophie stefan stephanie stephen
    steven susan susanne teresa thomas timothy ursula valerie veronique victoria walter werner william wolfgang yusuf""".split()
)
FIRST = tuple(sorted(name.capitalize() for name in GIVEN_NAMES))
UNLISTED = ("Ayumi", "Bogdan", "Calixte", "Dilnoza", "Ekene", "Feng", "Gudrun", "Hyun", "Ilmari", "Jovita", "Kwame", "Leokadia")
LAST = ("Adler", "Bravo", "Cerny", "Dubois", "Eriksen", "Fontana", "Grau", "Horvat", "Iversen", "Jansen", "Keller", "Lopez", "Moreau", "Novak")
CAPITALS = ("The", "Apache", "License", "Public", "General", "Monday", "January", "New", "York", "Europe", "Berlin", "Paris", "Madrid", "London", "Der", "Die", "Und", "Les", "Une", "Los", "Las", "This", "University", "Company")
STREETS = ("Street", "Road", "Avenue", "Lane", "Square", "Weg", "Platz")


def made_value(rng: random.Random, kind: str) -> str:
    def characters(of: str, least: int, most: int) -> str:
        return "".join(rng.choices(of, k=rng.randint(least, most)))

    digits = string.digits
    if kind in ("name", "known"):
        first, last = rng.choice(FIRST), rng.choice((rng.choice(LAST), characters("abdeilmnorstu", 4, 9).capitalize()))
        if kind == "name" and rng.random() < 0.5:
            first = rng.choice((*UNLISTED, characters("aeiklnorstxyz", 3, 8).capitalize()))
        name = rng.choice((f"{first} {last}", f"{first} {last}", f"{first} {last}", first if kind == "known" else last))
        return name.upper() if rng.random() < 0.1 else name
    if kind == "capital":
        word = characters("abdeilmnorstué", 2, 9)
        return rng.choice((word.capitalize(), word.capitalize(), word.upper(), rng.choice(CAPITALS)))
    if kind == "shout":
        return characters("ABDEILMNORSTU", 2, 10) + "!!"
    if kind == "short":
        return characters(string.ascii_lowercase, 4, 9) + characters(digits, 1, 4)
    if kind == "letters":
        return characters(string.ascii_lowercase, 6, 16)
    if kind == "address":
        return f"{characters(digits, 1, 3)} {rng.choice(LAST)} {rng.choice(STREETS)}"
    if kind == "account":
        iban = characters("ABDEFGINST", 2, 2) + characters(digits, 18, 22)
        return rng.choice((iban, f"{characters(digits, 3, 3)}-{characters(digits, 2, 2)}-{characters(digits, 4, 4)}", characters("ABCKLX", 1, 2) + characters(digits, 7, 8)))
    if kind == "secret":
        key = "AKIA" + characters(string.ascii_uppercase + digits, 16, 16)
        return rng.choice((key, characters("abcdef" + digits, 14, 40), f'"{characters("abcdef" + digits, 20, 40)}"', characters(string.ascii_letters + digits, 20, 40)))
    return rng.choice((
        characters(digits, 1, 4), f"{rng.randint(1, 9)}.{rng.randint(0, 9)}", str(rng.randint(1800, 2030)), f"{rng.randint(1, 99)}%",
        # Found by pattern, so they are nothing to learn as another kind.
        f"+1 ({characters(digits, 3, 3)}) 555-{characters(digits, 4, 4)}", characters(digits, 16, 16), f"{rng.randint(1, 99)}.{rng.randint(1, 255)}.{rng.randint(1, 255)}.{rng.randint(1, 99)}",
    ))


def labelled_phrases(count: int = 1200) -> list[tuple[list[str], list[int]]]:
    """``count`` phrases as words and their labels, with made-up words around them."""
    rng = random.Random(9)

    def around() -> list[str]:
        words = ["".join(rng.choices("abdeilmnorstué", k=rng.randint(2, 9))) for _ in range(rng.randint(0, 6))]
        return [rng.choice((w, w, w, w.capitalize(), w + ".", w + ",")) for w in words]

    phrases = []
    for i in range(count):
        words, labels = around(), []
        labels += [0] * len(words)
        for word in TEMPLATES[i % len(TEMPLATES)].split():
            kind = next((k for k in (*KINDS, *OTHERS) if "{" + k + "}" in word), None)
            parts = word.replace("{" + kind + "}", made_value(rng, kind)).split() if kind else [word]
            words += parts
            labels += [LABELS.get(kind, 0)] * len(parts)
        rest = around()
        phrases.append((words + rest, labels + [0] * len(rest)))
    return phrases
