"""Hand-edited logs: encodings, line breaks inside texts and columns in another order."""

import datetime as dt

from benchmarq.jobs.review_logs import read_review_logs

HEADER = "party_id,standard,measure,period,action,rationale,commentary,template_sent,response_received"


def test_logs_keep_their_texts(spark, tmp_path):
    # made-up reviews
    utf8 = f'{HEADER}\r\nA-R,MPS 1,Completed,1/4/2021, Watch ,"Dŵr, ""ok""\r\nline 2\n\tNA","£5 – café",Yes,\r\nA-R,MPS 1,Completed,31/02/2021,NA," \t",x,,NA\r\n'
    windows = f'{HEADER}\nB-R,OPS 1,Completed,01/12/2021,Iprp,"£5 – café","€ ’quoted’",No,Yes\nB-R,OPS 1,Completed,01/12/2021,Iprp,"£5 – café","€ ’quoted’",No,Yes\n'
    other = "commentary,party_id,standard,measure,period,action,rationale,template_sent,response_received\nlast,C-R,OPS 2,Completed,2021-04,a,b,c,d\n"
    for name, data in (("mps/a", b"\xef\xbb\xbf" + utf8.encode()), ("other/b", windows.encode("cp1252")), ("other/c", other.encode())):
        path = tmp_path / f"{name}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(data)
    got = read_review_logs(spark, {k: str(tmp_path / k) for k in ("mps", "other")}).collect()
    twice = ("other", "B-R", "OPS 1", "Completed", dt.date(2021, 12, 1), "Iprp", "£5 – café", "€ ’quoted’", "No", "Yes")
    wanted = [
        ("mps", "A-R", "MPS 1", "Completed", dt.date(2021, 4, 1), "Watch", 'Dŵr, "ok"\nline 2\n\tNA', "£5 – café", "Yes", None),
        ("mps", "A-R", "MPS 1", "Completed", None, None, None, "x", None, None), twice, twice,
        ("other", "C-R", "OPS 2", "Completed", None, "a", "b", "last", "c", "d"),
    ]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)
