"""Common given names by gender and script.

Names that often begin a sentence as ordinary words (Will, Bill, May, Hope) are left
out.  A name for either gender stands in one group only.
"""

from __future__ import annotations

GIVEN_NAMES = {group: tuple(dict.fromkeys(names.split())) for group, names in {
    ("female", "latin"): """
        Anna Maria Emma Laura Julia Sarah Sophie Claire Elena Lucia Carmen Ingrid Helen Alice Mary Linda Susan Karen Emily Jane
        Jennifer Patricia Elizabeth Barbara Jessica Nancy Lisa Betty Margaret Sandra Ashley Kimberly Donna Michelle Carol Amanda
        Dorothy Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha
        Katherine Catherine Christine Debra Rachel Carolyn Janet Heather Diane Olivia Julie Joyce Victoria Ruth Lauren Kelly
        Christina Joan Evelyn Judith Andrea Hannah Megan Cheryl Jacqueline Martha Gloria Teresa Ann Sara Madison Frances Kathryn
        Janice Abigail Sophia Judy Isabella Amber Denise Marilyn Danielle Beverly Charlotte Natalie Theresa Diana Brittany Doris
        Kayla Alexis Lori Marie Grace Rose Chloe Zoe Lucy Ella Mia Ava Amelia Harriet Fiona Siobhan Aoife Niamh Bridget Eleanor
        Ana Sofia Isabel Pilar Rosa Marta Cristina Beatriz Raquel Silvia Mercedes Dolores Guadalupe Gabriela Valentina Camila
        Daniela Alejandra Fernanda Mariana Juana Luisa Paula Patrícia Inês Joana Lucía María Sofía Mónica Verónica Ximena
        Francesca Giulia Chiara Federica Alessandra Paola Giovanna Martina Valeria Elisa Simona Ilaria Bianca
        Camille Manon Léa Chloé Élodie Amélie Céline Hélène Isabelle Nathalie Sylvie Monique Françoise Brigitte Aurélie Juliette
        Margaux Anne Louise Jeanne Mathilde Pauline Valérie Véronique Sandrine Geneviève
        Petra Sabine Monika Ursula Heike Birgit Gisela Renate Katharina Johanna Lena Lea Hanna Greta Frieda Anke Silke Anja Katja
        Claudia Susanne Angelika Jutta Elke Astrid Freya Sigrid Solveig Kirsten Karin Annika Linnea Maja Elsa Ida Saga Kaisa Aino
        Katarzyna Agnieszka Małgorzata Ewa Barbora Zuzana Jana Hana Lenka Tereza Magdalena Joanna Zofia Aleksandra Ivana Milica
        Jelena Dragana Ioana Mihaela Ilona Eszter Katalin Zsófia Olga Irina Natalia Natasha Svetlana Tatiana Ekaterina Anastasia
        Fatima Aisha Khadija Maryam Zainab Layla Leila Noor Amina Yasmin Samira Salma Huda Rania Nadia Farah Hanan Shirin Zahra
        Ayşe Fatma Emine Zeynep Elif Merve Esra Priya Anjali Deepika Pooja Neha Sunita Lakshmi Kavita Ananya Divya Meera Shreya
        Asha Nisha Rekha Mei Xiu Yuki Yuko Sakura Haruka Keiko Akiko Aiko Naomi Hye Eun Linh Thuy Siti Dewi Putri Ngozi Chioma
        Adaeze Amara Wanjiru Thandiwe Nomvula Zanele Akua Ama Abena Esther Miriam Rivka Tamar Yael Noa""",
    ("male", "latin"): """
        John James Robert Michael William David Thomas Peter Paul Daniel Carlos Pablo Pierre Jean Hans Klaus Stefan Luis Henry George
        Richard Joseph Charles Christopher Matthew Anthony Mark Donald Steven Stephen Andrew Kenneth Joshua Kevin Brian Edward Ronald
        Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander
        Frank Patrick Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Douglas Zachary Kyle Noah Ethan Jeremy Walter Keith
        Roger Terry Sean Austin Gerald Carl Harold Dylan Arthur Lawrence Jesse Bryan Joe Billy Bruce Gabriel Logan Albert Willie Alan
        Eugene Russell Vincent Philip Bobby Johnny Bradley Simon Oliver Harry Oscar Liam Lucas Mason Elijah Owen Luke Connor Callum
        Declan Ewan Angus Hamish Graham Nigel Trevor Colin Derek Stuart Neil Ian Craig Tom Tim Jim Mike Steve Dave Bob Ben Sam Dan
        Juan Miguel Javier Antonio Francisco Manuel Jesús José Alejandro Fernando Jorge Sergio Alberto Diego Rafael Ricardo Eduardo
        Andrés Álvaro Raúl Iván Rubén Enrique Ramón Santiago Mateo Joaquín Ignacio João Pedro Tiago Paulo Nuno Rui Gonçalo Thiago
        Marco Giuseppe Giovanni Luca Matteo Alessandro Francesco Lorenzo Andrés Paolo Roberto Stefano Davide Riccardo Fabio Luigi
        Jacques Michel Philippe François Nicolas Julien Laurent Olivier Antoine Guillaume Mathieu Thierry Alain Bernard Étienne Louis
        Hugo Théo Rémi Gérard René André Marcel Henri Yves Christophe Sébastien Frédéric
        Jürgen Wolfgang Dieter Uwe Bernd Günter Helmut Heinz Karl Otto Fritz Friedrich Matthias Andreas Markus Florian Sebastian Lukas
        Jonas Felix Maximilian Moritz Tobias Jan Kai Sven Lars Nils Erik Anders Björn Olaf Mikael Magnus Gustav Axel Johan Henrik
        Søren Mikkel Jens Niels Willem Pieter Joost Bram Daan Mikko Juhani Antti Timo
        Piotr Krzysztof Andrzej Tomasz Paweł Marcin Michał Jakub Łukasz Wojciech Jiří Petr Tomáš Pavel Václav Marek Milan Zoran Nikola
        Goran Luka Ivan Sergei Dmitri Vladimir Mikhail Alexei Andrei Nikolai Yuri Boris Igor Oleg László István Gábor Zoltán Attila
        Mihai Bogdan Cristian Radu
        Mohammed Muhammad Mohamed Ahmed Ahmad Ali Hassan Hussein Omar Youssef Yusuf Ibrahim Khalid Abdullah Mustafa Mahmoud Karim
        Tariq Bilal Hamza Samir Rashid Salim Faisal Imran Reza Hossein Mehmet Emre Murat Hüseyin Burak Kemal Raj Rahul Amit Sanjay
        Vijay Ravi Suresh Ramesh Rajesh Anil Sunil Arjun Rohan Vikram Arun Deepak Manoj Krishna Aditya Wei Ming Hiroshi Takashi
        Kenji Akira Haruto Kazuki Satoshi Joon Nguyen Minh Duc Budi Agus Chukwuemeka Emeka Chinedu Oluwaseun Tunde Kwame Kofi
        Kwabena Juma Kamau Sipho Thabo Moshe Avi Yossi Eitan Isaac Abraham""",
    ("female", "cyrillic"): """
        Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Анастасия Юлия Дарья Марина Людмила Галина Валентина Нина
        Вера Надежда Любовь Софья София Алиса Полина Ксения Виктория Александра Евгения Оксана Лариса Тамара Зоя Лидия Раиса Алина
        Кристина Маргарита Варвара Елизавета Вероника Диана Наталия Оксана Леся Милица""",
    ("male", "cyrillic"): """
        Иван Сергей Алексей Дмитрий Андрей Николай Михаил Павел Александр Владимир Евгений Максим Антон Игорь Олег Юрий Виктор
        Константин Роман Денис Артём Артем Илья Кирилл Никита Егор Борис Григорий Пётр Петр Василий Анатолий Валерий Виталий Вячеслав
        Станислав Фёдор Степан Тимофей Руслан Тимур Леонид Геннадий Георгий Лев Матвей Тарас Богдан Никола Милан""",
    ("female", "greek"): """
        Μαρία Ελένη Κατερίνα Σοφία Άννα Γεωργία Βασιλική Αικατερίνη Ιωάννα Δήμητρα Ειρήνη Παναγιώτα Αγγελική Ευαγγελία Χριστίνα
        Κωνσταντίνα Αναστασία Αθηνά Ελευθερία Παρασκευή Φωτεινή Δέσποινα Νίκη Ζωή""",
    ("male", "greek"): """
        Γιώργος Δημήτρης Νίκος Κώστας Παύλος Ανδρέας Γεώργιος Δημήτριος Νικόλαος Κωνσταντίνος Ιωάννης Γιάννης Παναγιώτης Βασίλης
        Χρήστος Αθανάσιος Θανάσης Μιχάλης Ευάγγελος Σπύρος Αντώνης Αναστάσιος Θεόδωρος Πέτρος Στέλιος Μανώλης Αλέξανδρος Σταύρος""",
}.items()}
