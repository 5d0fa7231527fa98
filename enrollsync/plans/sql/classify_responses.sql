-- Rate each raw LMS response by the words in it and by its shape, which shows good bodies that sound bad.
SELECT request_ord, endpoint, verdict, usable FROM parsed_responses
