"""Word lists and patterns for distinguishing person names from other capitalised words."""

# Titles, keyed by the gender they indicate.
TITLES = {
    "female": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Mlle", "Sra"),
    "male": ("Mr", "Sir", "Herr", "Sr"),
    None: ("Dr", "Prof", "Mx"),
}

# Lower-case particles that may appear within a name.
PARTICLES = ("van", "von", "der", "de", "del", "da", "di", "la", "bin", "ibn", "al")

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Aisha Alice Amanda Amelia Angela Anna Barbara Camille Carmen Charlotte Claire Deborah Elena Elizabeth Emily
        Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Margaret Maria Marie Mary
        Michelle Nancy Nicole Olivia Patricia Rachel Rebecca Sandra Sarah Sofia Stephanie Susan""",
    (
        "Latin",
        "male",
    ): """
        Ahmed Alexander Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward Eric George
        Hans Henry Jacques James Jason Javier John Joseph Joshua Juan Kevin Klaus Lucas Luis Matthew Michael Miguel
        Mohammed Omar Paul Peter Pierre Richard Robert Ryan Stephen Steven Thomas William""",
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Gendered suffixes for synthetic given names, used once GIVEN_NAMES is exhausted.
GIVEN_NAME_SUFFIXES = {
    ("Latin", "female"): "a ia ina ella ette",
    ("Latin", "male"): "o us an er old",
    ("Cyrillic", "female"): "а ия ина",
    ("Cyrillic", "male"): "ий ан ей",
    ("Greek", "female"): "α ια η",
    ("Greek", "male"): "ος ης ας",
}

# Common family names that the patterns below do not match.
FAMILY_NAMES = """
    Ali Brown Chen Clark Davis Garcia Jones Khan Kim Kumar Lee Li Liu Martin Miller Moore Müller Nguyen Patel Rossi
    Santos Sato Schmidt Silva Singh Smith Suzuki Taylor Wang Williams Zhang"""

# Typical family name prefixes and suffixes, in lower case.
FAMILY_PREFIX_PATTERN = "^(?:mc|o['’])"
GENDERED_SUFFIX_PATTERN = (
    "(?:ова|ева|ина|ская|ов|ев|ин|ский|ου|ος|ης|ας|ova|eva|ska|ski|ov|ev)$"
)
FAMILY_SUFFIX_PATTERN = "(?:son|sen|ski|ska|sky|wicz|ov|ova|ev|eva|enko|escu|poulos|ez|mann|zadeh|oğlu|ić|[ое]ва?|енко)$"

# English words that are capitalised in headings and at the start of sentences, and are never part of a name.
FUNCTION_WORDS = """
    a after all also an and are as at before but by dear for from had has he hello her hi his how i if in is it
    later madam my no not of on or our please said she so thanks that the their then there they this to today was
    we were what when where who why with yesterday you your"""
