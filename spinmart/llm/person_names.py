"""Given names, titles and alphabets for detecting person names and generating surrogates."""

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """alice amanda ana angela anna barbara camille carmen charlotte claire
        claudia elena elizabeth emily emma hannah isabel jane jennifer jessica julia karen laura
        lisa linda lucía maria maría marie mary monika nancy nathalie olivia patricia petra sabine
        sarah sofia sophie susan ursula""".split(),
    (
        "Latin",
        "male",
    ): """andreas andrew anthony antonio bob brian carlos charles daniel david
        françois george hans jacques james javier john josé joseph juan jürgen kevin klaus luis
        lukas matthew michael miguel nicolas pablo paul peter pierre richard robert stefan steven
        thomas william wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "анна елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай сергей".split(),
    ("Greek", "female"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    ("Greek", "male"): "γιώργος δημήτρης ιωάννης κώστας νίκος παναγιώτης".split(),
}

# Honorifics that mark the next capitalized word as a name. Only short titles take a period.
SHORT_TITLES = "Mr Mrs Ms Mx Dr Prof Mme Mlle Sr Sra Srta".split()
LONG_TITLES = "Miss Herr Herrn Frau Madame Monsieur Señor Señora".split()

# Phrases that mark the next capitalized words as a name. The first letter is case-insensitive.
INTRODUCTIONS = (
    "my name is",
    "full name:",
    "signed-off-by:",
    "ich heiße",
    "mein Name ist",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
)

# Name suffixes that indicate gender, with longer suffixes before shorter ones.
GENDERED_ENDINGS = (
    """dóttir son ová ova ska ski ская ский ова ева ина ов ев ин ου ος ης ας
    a o а я α η""".split()
)

# (vowels, consonants) for each script.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыэюя", "бвгдзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρτφχ"),
}
