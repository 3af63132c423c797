"""Short word lists for distinguishing names, numbers and units from other words."""

# Words that often start a sentence, so capitalisation alone does not indicate a name.
ENGLISH_SENTENCE_STARTERS = """
    after all an and are as at be because before but by calculate can choose compute could did do
    does during each every explain find for from given he her here his how however if in is it its
    last let my next no not now of on or our she since so solve some suppose that the their then
    there these they this to today was we were what when where which while who why will with would
    write yesterday you your
""".split()
FRENCH_SENTENCE_STARTERS = """
    au avec ce combien dans de des du elle en est et il la le les par pour que quel quelle qui si
    sur un une
""".split()
GERMAN_SENTENCE_STARTERS = """
    auf das dem den der die ein eine er es für im ist mit nicht sie und von welche wenn wie zu
""".split()
SPANISH_SENTENCE_STARTERS = (
    "al con cuál cuántos del el ella las lo los para por qué se su una".split()
)
SENTENCE_STARTERS = (
    ENGLISH_SENTENCE_STARTERS
    + FRENCH_SENTENCE_STARTERS
    + GERMAN_SENTENCE_STARTERS
    + SPANISH_SENTENCE_STARTERS
)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, weight, volume, time, currency and angle: singular forms and abbreviations.
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    hectare milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint
    gallon second minute hour day week month year cent dollar euro peso rupee degree
""".split()
_OTHER_UNITS = """
    inch inches foot feet yen percent mm cm km ft yd mg kg oz lb lbs ml sec min hr hrs mph kph usd
    eur gbp
""".split()
UNITS = _UNIT_NAMES + [f"{name}s" for name in _UNIT_NAMES] + _OTHER_UNITS

# Gendered English pronouns, which may change when a name is replaced.
PRONOUNS = "he him his himself she her hers herself".split()

# Honorifics. A capitalised word that follows one is a person's name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra Srta".split()

# Phrases that introduce a person's name.
INTRODUCTIONS = [
    "my name is",
    "signed by",
    "je m'appelle",
    "ich heiße",
    "mein name ist",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
]

# English street types and their abbreviations, which follow the street name.
STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln".split()
# German street name suffixes.
STREET_SUFFIXES = "straße strasse str gasse allee weg platz".split()
# French and Spanish street types, which precede the name, and the particles that may follow them.
FRENCH_STREET_TYPES = "rue avenue boulevard impasse chemin allée quai".split()
SPANISH_STREET_TYPES = "calle avenida paseo plaza camino".split()
STREET_PARTICLES = "de du des del la las los".split()

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        alice amelia anna barbara camille carmen charlotte chloe claire claudia elena elizabeth
        emily emma fatima hannah helga isabel jane jennifer jessica julia karen laura linda lucia
        margaret maria marie mary monika olivia patricia priya sarah sofia sophie susan ursula yuki
    """.split(),
    (
        "latin",
        "male",
    ): """
        ahmed andrew antonio bob carlos charles daniel david diego edward francisco george hans
        henry hiroshi jacques james javier john jose joseph juan klaus louis luis matthew michael
        miguel oliver paul peter pierre rahul richard robert stefan thomas tom william wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        анастасия анна дарья екатерина елена ирина людмила мария наталья ольга светлана татьяна
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        александр алексей андрей борис владимир дмитрий иван максим михаил николай павел сергей
    """.split(),
    (
        "greek",
        "female",
    ): "αικατερίνη βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}

# Family name suffixes that indicate gender.
FAMILY_NAME_SUFFIXES = (
    "ova ová ov ska ski dóttir son ова ева ина ская ов ев ин ский ου ος ης ας".split()
)
# Suffixes that indicate gender for given names not listed above.
GIVEN_NAME_SUFFIXES = "a ine ette elle o us а я й α η".split()
