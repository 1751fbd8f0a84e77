"""Small invented exports used across the tests (all content is made up)."""

DEVICE_TXT = (
    "Salt Roads (Mira Okafor)\n"
    "- Your Highlight on page 12 | Location 170-172 | Added on Monday, March 4, 2019 9:05:07 PM\n"
    "\n"
    "The tide keeps no ledger.\n"
    "==========\n"
    "Salt Roads (Mira Okafor)\n"
    "- Your Bookmark on page 13 | Location 180 | Added on Monday, March 4, 2019 9:06:00 PM\n"
    "\n"
    "\n"
    "==========\n"
    "Field Notes\n"
    "- Your Note at location 44 | Added on Tuesday, 5 March 2019 08:00:00\n"
    "\n"
    "first line\n"
    "second line\n"
    "==========\n"
    "Salt Roads (Mira Okafor)\n"
    "- Highlight Loc. 120-25 | Added on Friday, 1 March 19 10:00:00\n"
    "\n"
    "The tide keeps no ledger.\n"
    "==========\n"
)

V1_CSV = (
    "Book Title,Authors,Chapter Title,Date of Highlight,Book URL,Chapter URL,Highlight URL,Highlight,Personal Note\n"
    "Salt Roads,M. Okafor,One,2021-03-04,https://books.example/9781234567897/,c1,h1,The tide keeps no ledger.,dropped\n"
)

V2_CSV = (
    "Book Title,Chapter Title,Date of Highlight,Book URL,Chapter URL,Annotation URL,Highlight,Personal Note\n"
    '"Salt Roads, revised",Two,2022-01-02,https://books.example/9781234567897/,c2,a2,"Say ""when"",\n'
    'then stop.",\n'
)
