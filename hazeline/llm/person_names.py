"""Word lists for detecting and replacing person names."""

# Common given names by script and typical gender. A name's surrogate is drawn from the same group.
GIVEN_NAMES = {
    ("Latin", "feminine"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia Elizabeth Emily Emma Fatima Hannah"
        " Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Nancy"
        " Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ),
    ("Latin", "masculine"): (
        "Ahmed Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Jacques James Javier John"
        " José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Pablo Paul Peter Philippe Pierre Rahul"
        " Richard Robert Stefan Steven Thomas William Wolfgang"
    ),
    ("Latin", "neutral"): "Alex Casey Dominique Jamie Kim Robin Sam Sasha",
    (
        "Cyrillic",
        "feminine",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "masculine",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "feminine"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "masculine"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = "Dr Frau Herr Madame Mlle Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra Srta".split()

# Surname suffixes that indicate gender, and are therefore preserved in the surrogate.
GENDERED_ENDINGS = (
    "ov ova ová ev eva ski ska sky ов ова ев ева ин ина ский ская ος ου ης ας".split()
)
